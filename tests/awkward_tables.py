"""Generate small lead tables that cover many edge cases.

All data is synthetic, including the deliberately malformed CSV and LIBSVM lines.
"""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LABELS = [None, "", " ", "a", "A", "a ", "null", "default", "1", "01", "é"]
LABELS += [
    "e\N{COMBINING ACUTE ACCENT}",
    "🛒",
    "Ｓ",
    "it's",
    "${x}",
    "back\\slash",
    'say "hi"',
]
UNSERIALIZABLE_LABELS = ["x,y", "two\nlines", "long " * 100]
NUMBERS = [
    None,
    "",
    "NA",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "1e999",
    "1,200",
    "１２",
    "\t3",
    "4\n",
]
NUMBERS += [
    "0",
    "-0",
    "5.",
    ".5",
    "+7",
    " 12 ",
    "1e3",
    "2.5E-1",
    "-99999",
    "007",
    "3",
    "1",
]
DATES = [
    None,
    "",
    "NA",
    "12MAR12",
    "12XXX12:00:00:00",
    "12MARC12:00:00:00",
    "12MAR012:00:00:00",
]
DATES += [
    "12MAR12:00:00:00",
    " 1march1999:1:2:3 est.",
    "31FEB12:00:00:00",
    "00JAN50:00:00:00",
]
DATES += [
    "31DEC49:24:00:00",
    "99Dec1899:99:99:99",
    "15JAN1900:00:00:00",
    "05OCT1582:00:00:001\n",
]
INTS = [None, 0, 0, 0, 1, 3, -1, 999_999_990, -(2**31)]
DOUBLES = [None, nan, inf, -inf, 0.0, -0.0, 1.5, -2.25, 1e-9, 1e12]
BIGINTS = [None, 0, 2**31, -(2**63)]

_COLUMN_KINDS = {
    "category": (pa.string(), LABELS),
    "number": (pa.string(), NUMBERS),
    "date": (pa.string(), DATES),
    "flag": (pa.string(), [None, "", "true", "false"]),
    "constant": (pa.string(), [None, ""]),
    "digits": (pa.string(), ["", "1", "01", "+2"]),
    "free": (pa.string(), LABELS + UNSERIALIZABLE_LABELS),
    "int": (pa.int32(), INTS),
    "double": (pa.float64(), DOUBLES),
    "bigint": (pa.int64(), BIGINTS),
}
_NARROW_COLUMN_KINDS = (
    ["category"] * 3 + ["flag"] * 8 + ["constant"] + ["number"] * 10 + ["date"] * 4
)
_NARROW_COLUMN_KINDS += (
    ["flag"] + ["int"] * 10 + ["double"] * 3 + ["bigint"] + ["flag"] * 6 + ["free"] * 3
)
_EXTRA_COLUMN_KINDS = [
    "free",
    "int",
    "digits",
    "date",
    "bigint",
    "number",
    "flag",
    "double",
    "constant",
]
ATTRIBUTES = {
    f"var_{i:04d}": kind
    for i, kind in enumerate(_NARROW_COLUMN_KINDS + _EXTRA_COLUMN_KINDS, 1)
}

ROLES = {
    **{f"var_{i:04d}": "category" for i in [*range(1, 13), 51, 52]},
    **{f"var_{i:04d}": "number" for i in [*range(13, 23), 55, 56]},
    **{f"var_{i:04d}": "date" for i in [*range(23, 27), 54]},
    "var_0027": "drop",
    "var_0028": "drop",
    "var_0029": "unheard of",
    "var_9999": "number",
    "VAR_0030": "drop",
    "branch_id": "drop",
    "target": "category",
}


def _random_attributes(rng, n_rows, n_columns):
    return {
        name: pa.array(
            rng.choices(_COLUMN_KINDS[kind][1], k=n_rows), _COLUMN_KINDS[kind][0]
        )
        for name, kind in list(ATTRIBUTES.items())[:n_columns]
    }


def _random_column(rng, values, n_rows, data_type):
    return pa.array(rng.choices(values, k=n_rows), data_type)


def _random_timestamps(rng, n_rows):
    hours = [0, 0, 23.9999, 24, 218.5, 24 * 40]
    timestamps = [datetime(2024, 3, 1) + timedelta(hours=hour) for hour in hours]
    return _random_column(rng, timestamps, n_rows, pa.timestamp("us"))


def _with_redeliveries(rng, table):
    indices = list(range(table.num_rows))
    indices += indices[:10] + indices[:1] * (table.num_rows // 2)
    rng.shuffle(indices)
    return table.take(pa.array(indices, pa.int64()))


def _make_leads(rng, n_rows, n_columns):
    table = pa.table(
        {
            "lead_id": pa.array(range(-5, n_rows - 5), pa.int64()),
            "branch_id": _random_column(
                rng, [None, 9, 9, 9, 10, -1], n_rows, pa.int64()
            ),
            **_random_attributes(rng, n_rows, n_columns),
            "target": _random_column(rng, [None, 0, 1, 1, 1, 1, 2], n_rows, pa.int32()),
        }
    )
    all_null = pa.Table.from_pylist(
        [{"lead_id": 10**15}] if n_rows else [], table.schema
    )
    return pa.concat_tables([table, all_null])


def _make_new_leads(rng, n_rows):
    columns = {
        "message_id": pa.array(range(-3, n_rows - 3), pa.int64()),
        "lead_id": _random_column(
            rng, [0] * 30 + list(range(n_rows - 30, n_rows + 30)), n_rows, pa.int64()
        ),
        "sent_at": _random_timestamps(rng, n_rows),
        "branch_id": _random_column(rng, [None, 9], n_rows, pa.int64()),
        **_random_attributes(rng, n_rows, 50),
    }
    for name in ("var_0001", "var_0003"):
        columns[name] = _random_column(
            rng, LABELS + UNSERIALIZABLE_LABELS, n_rows, pa.string()
        )
    return _with_redeliveries(rng, pa.table(columns))


def _make_score_log(rng, n_rows):
    probabilities = [None, nan, inf, 0.0, -0.0, 0.5, 0.5, 0.5 + 1e-15, 1.0, -3.0, 0.25]
    scores = {
        "score_id": pa.array(range(n_rows), pa.int64()),
        "lead_id": _random_column(rng, range(20), n_rows, pa.int64()),
        "branch_id": _random_column(rng, [None, 1, 1, 2], n_rows, pa.int64()),
        "model_name": _random_column(
            rng, ["big"] * 20 + ["Big"] * 9 + [""], n_rows, pa.string()
        ),
        "fold": _random_column(rng, [None, 0, 1, 7], n_rows, pa.int32()),
        "scored_at": _random_timestamps(rng, n_rows),
        "probability": _random_column(rng, probabilities, n_rows, pa.float64()),
        "target": _random_column(rng, [None, 0, 0, 1, 1, 2], n_rows, pa.int32()),
    }
    return _with_redeliveries(rng, pa.table(scores))


def _make_archive(files):
    lines = [(name, line) for name, file_lines in files.items() for line in file_lines]
    return pa.table(
        {
            "line_id": pa.array(range(len(lines)), pa.int64()),
            "file_name": pa.array([name for name, _ in lines], pa.string()),
            "line": pa.array([line for _, line in lines], pa.string()),
        }
    )


def _make_csv_lines(rng, wide_leads):
    def format_field(value):
        text = (
            ""
            if value is None or value in (inf, -inf) or value != value
            else str(value)
        )
        needs_quotes = "," in text or text.startswith('"') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    header = ",".join(wide_leads.column_names)
    records = [
        ",".join(map(format_field, row.values())) for row in wide_leads.to_pylist()
    ]
    files = {"007": [header, *records[:50]], "only a header.csv": [header]}
    if records:
        without_target = records[0].rpartition(",")[0]
        files["a=b%20/c.csv"] = [
            None,
            *records[50:],
            records[50],
            header,
            "",
            "7",
            "8,",
            '9,1,"a',
        ]
        files[""] = [
            header,
            '9,"1"2',
            records[1] + ",x,y",
            records[2] + ',"open',
            '1,2,"a"',
        ]
        files[""] += [
            f"{without_target},{target}" for target in ("NA", "1.0", "2147483648", " 1")
        ]
    return _make_archive(files)


def _with_drift(rng, wide_leads):
    """Return the leads with unseen labels in a categorical column and text in an integer column."""
    drifted_values = {
        "var_0002": LABELS + ["new", "x,y", "A "],
        "var_0031": ["NA", "0.5", str(2**40)],
    }
    for name, values in drifted_values.items():
        column = _random_column(rng, values, wide_leads.num_rows, pa.string())
        wide_leads = wide_leads.set_column(
            wide_leads.column_names.index(name), name, column
        )
    return wide_leads


def _make_svm_lines(rng, n_rows):
    def make_valid_line():
        pairs = [
            f"{i}:{rng.choice(['1', '0', '-0.0', '.5', '+2.', '1E-3'])}"
            for i in range(1, 8)
        ]
        sampled_pairs = [pair for pair in pairs if rng.random() < 0.6]
        return "  ".join(
            [rng.choice(["1", "1.0", "1E0", "0", "-0", "+1"]), *sampled_pairs, "8:4"]
        )

    edge_cases = [
        None,
        "",
        "  ",
        " # 1 1:1",
        "1",
        " 0 ",
        "1 012:0",
        "2 1:1",
        "x",
        "1:1",
        "1\t2:1",
        "\t",
    ]
    edge_cases += [
        "1 0:1",
        "1 2:1 2:1",
        "1 30:1 2:1",
        "1 2:1 1:x",
        "1 1234567:1",
        "1 1:",
        "1 :1",
        "1 5",
    ]
    edge_cases += [
        "1 1:1e999",
        "1 1:NaN",
        "1 1:2:3",
        "1 -1:1",
        "1 1:1 # note",
        "1 1:1\n",
    ]
    return _make_archive(
        {
            "a": [make_valid_line() for _ in range(n_rows)],
            "b": edge_cases if n_rows else [],
        }
    )


def _make_vocabulary_lines():
    def format_line(name, labels):
        return f'{name}, "{",".join(label for label in labels if label is not None)}"'

    vocabulary_columns = [
        name for name in ATTRIBUTES if name <= "var_0012" and name != "var_0005"
    ]
    lines = [
        format_line("var_0001", ["stale"]),
        "no comma",
        ', "nameless"',
        'var_0002,"tight"',
    ]
    lines += [
        format_line(name, ["a", "retired", *_COLUMN_KINDS[ATTRIBUTES[name]][1], ""])
        for name in vocabulary_columns
    ]
    lines += [
        format_line("var_0053", _COLUMN_KINDS["digits"][1]),
        format_line("var_0027", ["", "true", "false"]),
    ]
    lines += [
        format_line("var_0042", ["", "true", "false"]),
        format_line("var_2001", [""]),
        'var_0002, "open',
    ]
    lines += [format_line("target", ["0"])]
    return pa.table({"line_no": pa.array(range(len(lines)), pa.int64()), "line": lines})


def _make_embeddings(n_rows):
    vectors = [
        [3, 4],
        [0, -0.0],
        [],
        None,
        [1, None],
        [nan],
        [inf, 1],
        [1e-30, 3e38, -0.1],
        [3, 4],
    ]
    vectors = vectors * 2 if n_rows else []
    return pa.table(
        {
            "vec_id": pa.array(range(len(vectors)), pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "label": pa.array(
                [[-7, 0, None, 2**31 - 1][i % 4] for i in range(len(vectors))], "int32"
            ),
        }
    )


def write(output_dir: Path, n_rows: int = 150) -> str:
    """Write the tables and return their directory. With ``n_rows=0``, only config tables have data."""
    rng = random.Random(7)
    wide_leads = _make_leads(rng, n_rows, len(ATTRIBUTES))
    tables = {
        "leads": _make_leads(rng, n_rows, 50),
        "wide_leads": wide_leads,
        "column_roles": pa.table(
            {"column_name": list(ROLES), "column_role": list(ROLES.values())}
        ),
        "new_leads": _make_new_leads(rng, n_rows),
        "score_log": _make_score_log(rng, 4 * n_rows),
        "csv_lines": _make_csv_lines(rng, wide_leads),
        "svm_lines": _make_svm_lines(rng, n_rows),
        "vocabulary_lines": _make_vocabulary_lines(),
        "embeddings": _make_embeddings(n_rows),
        "later_csv_lines": _make_csv_lines(rng, _with_drift(rng, wide_leads)),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
