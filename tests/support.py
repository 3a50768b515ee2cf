"""Small helpers shared by the tests."""

from contextlib import contextmanager
from pathlib import Path

import numpy as np

from broadsheet.operators import indexing


def rows(df):
    """Collect a DataFrame's rows as tuples, sorted for deterministic comparison."""
    return sorted((tuple(row) for row in df.collect()), key=nulls_first)


def nulls_first(values):
    """Return a sort key for a tuple that orders None before other values."""
    return [(value is not None, value) for value in values]


def evaluate_expression(frame, texts, expression):
    """Evaluate a SQL expression over a ``text`` column and return the results in input order."""
    df = frame(enumerate(texts), "i int, text string").repartition(1)
    return [value for _, value in sorted(df.selectExpr("i", expression).collect())]


def write_files(directory: Path, files: dict[str, list[str]]) -> str:
    """Write lines of text to named files in a directory and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(line + "\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def read_output_lines(directory) -> list[str]:
    """Return the sorted, non-empty lines of all Spark part files under a directory."""
    parts = Path(directory).rglob("part-*")
    return sorted(
        line for part in parts for line in part.read_text("utf-8").split("\n") if line
    )


def pairwise_auc(scores, labels):
    """Compute AUC by comparing every positive example with every negative example."""
    scores = np.asarray(scores)
    is_positive = np.asarray(labels) == 1
    if is_positive.all() or not is_positive.any():
        return None
    pos_scores = scores[is_positive][:, None]
    neg_scores = scores[~is_positive][None, :]
    return float(np.mean((pos_scores > neg_scores) + 0.5 * (pos_scores == neg_scores)))


def record_lookup_skew(monkeypatch) -> list[float]:
    """Record the fraction of cells in the largest of 64 partitions per shuffled label lookup."""
    max_fractions = []
    original_salted = indexing._salted

    def spy(*args):
        cells, entries = original_salted(*args)
        partitions = cells.selectExpr(
            "pmod(hash(position, label, salt), 64) AS task"
        ).groupBy("task")
        sizes = [size for _, size in partitions.count().collect()]
        max_fractions.append(max(sizes) / sum(sizes) if sizes else 0)
        return cells, entries

    monkeypatch.setattr(indexing, "_salted", spy)
    return max_fractions


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
