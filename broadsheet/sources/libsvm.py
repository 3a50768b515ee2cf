"""Read and write LIBSVM text: a label, then ``index:value`` pairs with ascending 1-based indexes.

Writing uses Spark's built-in data source. Reading uses a custom parser, because the built-in reader
fails on the first malformed line and does not report the source line of each example.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.numbers import DECIMAL_PATTERN, is_finite, parse_number
from broadsheet.functions.sql import evaluate_once, quoted
from broadsheet.functions.vectors import MAX_WIDTH, width_metadata
from broadsheet.sources.lines import LINE_KEY, TextFiles
from broadsheet.sources.workspace import new_scratch_path

logger = logging.getLogger(__name__)

_SKIP_CONDITION = "line IS NULL OR trim(line) = '' OR startswith(trim(line), '#')"
_PROBE_LINES = 200


@dataclass(frozen=True)
class LineValidationRules:
    """Source-specific constraints on top of the format. Lines that violate them are malformed.

    Attributes:
        labels: The allowed labels. If empty (the default), any number is accepted.
        index_digits: The maximum digits in an index. By default any 32-bit index is accepted.
    """

    labels: Collection[float] = ()
    index_digits: int = len(str(MAX_WIDTH))


def parse_libsvm(
    lines: DataFrame, rules: LineValidationRules = LineValidationRules()
) -> DataFrame:
    """Parse the ``line`` column, adding ``label``, ``indexes``, ``values`` and ``status``.

    The status is the first match among ``skipped`` (blank or a ``#`` comment), ``bad_label``,
    ``bad_pair``, ``bad_order`` and ``ok``.
    """
    label_expr = parse_number("substring_index(trim(line), ' ', 1)")
    allowed_labels = ", ".join(f"{value}D" for value in rules.labels)
    is_valid_label = (
        f"label IN ({allowed_labels})" if allowed_labels else "label IS NOT NULL"
    )
    line_pattern = (
        rf"^[^ ]++(?: ++[0-9]{{1,{rules.index_digits}}}+:{DECIMAL_PATTERN})*+\z"
    )
    pairs_expr = f"""CASE WHEN {is_valid_label} AND trim(line) RLIKE r'{line_pattern}' THEN struct(
        TRY_CAST(regexp_extract_all(line, ' ([0-9]++):') AS ARRAY<INT>) AS indexes,
        CAST(regexp_extract_all(line, ':([^ ]++)') AS ARRAY<DOUBLE>) AS values
    ) END"""
    # An index that overflows 32 bits is cast to null, which makes array_contains return null.
    status_expr = f"""CASE
        WHEN {_SKIP_CONDITION} THEN 'skipped'
        WHEN ({is_valid_label}) IS NOT TRUE THEN 'bad_label'
        WHEN array_contains(indexes, -1) IS NULL
            OR NOT {is_finite("greatest(array_max(values), -array_min(values))")} THEN 'bad_pair'
        WHEN get(indexes, 0) = 0 OR indexes != sort_array(array_distinct(indexes)) THEN 'bad_order'
        ELSE 'ok'
    END"""
    # Adding zero normalizes a label of -0.0 to 0.0.
    return (
        lines.selectExpr("*", f"{evaluate_once(f'{label_expr} + 0D')} AS label")
        .selectExpr("*", f"{evaluate_once(pairs_expr)} AS _pairs")
        .selectExpr("* EXCEPT (_pairs)", "_pairs.*")
        .selectExpr("*", f"{status_expr} AS status")
    )


def find_max_index(lines: DataFrame, rules: LineValidationRules) -> int:
    """Return the maximum feature index across valid lines, or 0 if there is none.

    A sample of the first examples gives a lower bound. Indexes are ascending, so only lines whose
    last index exceeds that bound need to be fully parsed.
    """

    def get_max_index_per_line(df: DataFrame) -> DataFrame:
        examples = parse_libsvm(df, rules).filter("status = 'ok'")
        return examples.selectExpr("coalesce(array_max(indexes), 0) AS highest")

    bound = max(
        (row.highest for row in get_max_index_per_line(lines).head(_PROBE_LINES)),
        default=0,
    )
    last_index = "try_cast(substring_index(substring_index(rtrim(line), ' ', -1), ':', 1) AS INT)"
    candidates = get_max_index_per_line(lines.filter(f"{last_index} > {bound}"))
    return candidates.selectExpr(f"greatest(max(highest), {bound})").first()[0]


def read_libsvm(
    spark: SparkSession,
    path: str,
    label_column: str = "label",
    features_column: str = "features",
    width: int | None = None,
    rules: LineValidationRules = LineValidationRules(),
) -> DataFrame:
    """Read the valid examples as ``file_name``, ``line_id``, a label and a sparse vector.

    All vectors have size ``width``, which defaults to the maximum feature index. Malformed lines
    are dropped and their count is logged. The text is parsed once into a Parquet table in the
    checkpoint directory, with the vectors in their serialized form.
    """
    files = TextFiles(spark, path)
    max_index = find_max_index(files.lines(numbered=False), rules)
    width = max_index if width is None else width
    if width < max_index:
        raise ValueError(
            f"{path} holds the index {max_index}, beyond the width of {width}"
        )

    vector_expr = f"""named_struct(
        'type', 0Y, 'size', {width}, 'indices', transform(indexes, i -> i - 1), 'values', values
    )"""
    parsed = (
        parse_libsvm(files.lines().filter(f"NOT ({_SKIP_CONDITION})"), rules)
        .selectExpr("*", "status = 'ok' AS ok")
        .selectExpr(
            *LINE_KEY, "label", "ok", f"IF(ok, {vector_expr}, NULL) AS features"
        )
    )
    scratch_path = new_scratch_path(spark, "examples")
    parsed.write.parquet(scratch_path)
    schema = parsed.drop("features").schema.add("features", VectorUDT())
    table = spark.read.schema(schema).parquet(scratch_path)
    if n_malformed := table.filter("NOT ok").count():
        logger.warning("%d malformed lines of %s are left out", n_malformed, path)
    examples = (
        table.filter("ok").drop("ok").withMetadata("features", width_metadata(width))
    )
    return examples.toDF(*LINE_KEY, label_column, features_column)


def write_libsvm(
    examples: DataFrame,
    path: str,
    label_column: str = "label",
    features_column: str = "features",
    partition_by: str | None = None,
) -> DataFrame:
    """Write one LIBSVM line per row to a new directory and return the input for chaining."""
    partition_columns = [partition_by] if partition_by else []
    labelled = examples.selectExpr(
        f"CAST({quoted(label_column)} AS DOUBLE) AS label",
        f"{quoted(features_column)} AS features",
        *map(quoted, partition_columns),
    )
    labelled.write.save(path, format="libsvm", partitionBy=partition_columns or None)
    return examples
