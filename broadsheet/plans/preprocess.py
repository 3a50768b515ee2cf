"""Jobs that encode raw rows as feature vectors and write them to storage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from broadsheet.functions.sql import quoted
from broadsheet.operators.cleaning import cast_target
from broadsheet.operators.encoding import FeatureEncoder, training_table
from broadsheet.operators.indexing import LabelIndexer, naming_unseen_labels
from broadsheet.operators.numeric import encode_numerical
from broadsheet.roles import ColumnRoles
from broadsheet.sources.csv import CsvExtract
from broadsheet.sources.libsvm import write_libsvm
from broadsheet.sources.lines import LINE_KEY
from broadsheet.sources.tables import write_table
from broadsheet.sources.vocabulary import read_vocabulary
from broadsheet.sources.workspace import materialize


def preprocess(
    spark: SparkSession,
    input_path: str,
    vocabulary_path: str,
    output_path: str,
    roles: ColumnRoles,
    header: str | None = None,
    types: Mapping[str, str] | None = None,
    checked: bool = False,
    keep_result: bool = False,
) -> DataFrame:
    """Encode every record of a ``CsvExtract`` with a saved vocabulary and write LIBSVM files.

    After the header and schema inference scans, this is a single pass from CSV to LIBSVM.

    Returns:
        The encoded examples. Set ``keep_result`` if they will be reused: this avoids re-encoding
        and retains ``file_name`` and ``line_id``, which LIBSVM cannot store.

    Raises:
        UnseenLabel: A label is missing from the vocabulary. No output is committed.
    """
    extract = CsvExtract(spark, input_path, header, types, checked)
    vocabulary = read_vocabulary(spark, vocabulary_path)
    encoder = FeatureEncoder.from_vocabulary(vocabulary, roles, extract.types)
    keep = LINE_KEY if keep_result else ()
    encoded = encoder.encode(extract.records(numbered=keep_result), keep)
    examples = encoded.select(*keep, "label", "features")
    with naming_unseen_labels():
        return write_libsvm(
            materialize(examples) if keep_result else examples, output_path
        )


def find_unseen_labels(
    spark: SparkSession,
    input_path: str,
    vocabulary_path: str,
    roles: ColumnRoles,
    header: str | None = None,
) -> DataFrame:
    """Return each label that would fail ``preprocess``, with ``n_records`` and first occurrence."""
    records = CsvExtract(spark, input_path, header).records(numbered=True)
    vocabulary = read_vocabulary(spark, vocabulary_path)
    columns = roles.kept(records.columns)
    indexer = LabelIndexer(vocabulary, columns, listed_only=True, null_as_empty=True)
    return (
        indexer.index(records, LINE_KEY, strict=False)
        .selectExpr(*LINE_KEY, f"inline({indexer.unseen()})")
        .groupBy("column_name", "label")
        .agg(
            expr("count(*) AS n_records"),
            expr("min(struct(line_id, file_name)) AS first"),
        )
        .selectExpr(
            "* EXCEPT (first)", "first.line_id AS first_line_id", "first.file_name"
        )
    )


def preprocess_table(
    df: DataFrame,
    output_path: str,
    roles: ColumnRoles,
    keep: Sequence[str] = (),
    as_libsvm: bool = False,
) -> DataFrame:
    """Fit an encoder on a typed table, encode its rows, and save ``encoder`` and ``features``.

    Features are written as Parquet, or as LIBSVM if ``as_libsvm`` is set.

    Returns:
        The ``keep`` columns, the target as a double, and the feature vectors.
    """
    encoder = FeatureEncoder.fit(df, roles)
    encoder.save(f"{output_path}/encoder")
    encoded = encoder.encode(df, keep).withColumnRenamed("label", roles.target)
    examples = training_table(encoded, "features", roles.target, keep)
    if as_libsvm:
        # LIBSVM cannot store the ``keep`` columns, so materialize a copy for the caller.
        examples = materialize(examples) if keep else examples
        return write_libsvm(examples, f"{output_path}/features", roles.target)
    return write_table(examples, f"{output_path}/features")


def numeric_features(
    df: DataFrame, roles: ColumnRoles, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, the target as a double, and a numeric ``features`` vector."""
    labeled = df.withColumn(roles.target, cast_target(df, roles.target))
    return training_table(
        encode_numerical(labeled, roles), "numeric", roles.target, keep
    )


def write_quarantine(encoded: DataFrame, path: str, keep: Sequence[str]) -> None:
    """Write one row per ``unseen`` label: the ``keep`` columns, ``column_name`` and ``label``."""
    encoded.selectExpr(*map(quoted, keep), "inline(unseen)").write.parquet(path)


def encode_new_rows(
    df: DataFrame, encoder_path: str, output_path: str, keep: Sequence[str]
) -> DataFrame:
    """Encode rows with a saved encoder and write the ``features`` and ``quarantine`` tables.

    Rows with unseen labels are quarantined instead of failing the job.

    Returns:
        The feature table, read back from storage.
    """
    encoder = FeatureEncoder.load(encoder_path, df.sparkSession)
    encoded = materialize(
        encoder.encode(df, keep, strict=False).select(
            *map(quoted, keep), "features", "unseen"
        )
    )
    write_quarantine(encoded, f"{output_path}/quarantine", keep)
    return write_table(
        encoded.filter("size(unseen) = 0").drop("unseen"), f"{output_path}/features"
    )
