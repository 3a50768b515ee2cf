"""Readers and conventions for the lead tables, each stored as ``<name>.parquet`` in one directory.

* ``leads`` and ``wide_leads``: labelled leads with 50 and 1,934 anonymized attributes.
* ``column_roles``: the role of each attribute that has one.
* ``new_leads``: messages with unlabelled leads, including late arrivals, duplicates and updates.
* ``score_log``: probabilities predicted by earlier models, with the actual outcomes.
* ``csv_lines``, ``svm_lines`` and ``vocabulary_lines``: archived text files, one row per line.
* ``later_csv_lines``: a later extract containing labels missing from the saved vocabulary.
* ``embeddings``: labelled dense vectors.
"""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.numbers import is_finite
from broadsheet.operators.indexing import LabelIndexer
from broadsheet.operators.ordering import get_latest_rows
from broadsheet.roles import ColumnRoles
from broadsheet.sources.libsvm import LineValidationRules, read_libsvm
from broadsheet.sources.tables import repartition_for_parallelism
from broadsheet.sources.vocabulary import read_vocabulary
from broadsheet.streaming.job import read_stream


def attributes(first: int, last: int) -> list[str]:
    """Return the attribute column names numbered ``first`` to ``last``, inclusive."""
    return [f"var_{number:04d}" for number in range(first, last + 1)]


CATEGORY_COLUMNS = attributes(1, 12)
NUMBER_COLUMNS = attributes(13, 22)
DATE_COLUMNS = attributes(23, 26)
DROP_COLUMNS = attributes(27, 28)
TYPED_NUMBER_COLUMNS = attributes(29, 40)
FLAG_COLUMNS = attributes(42, 47)
TOWN, OCCUPATION, MAILING_CODE = attributes(48, 50)
FEATURE_COLUMNS = [
    *CATEGORY_COLUMNS,
    *NUMBER_COLUMNS,
    *DATE_COLUMNS,
    *TYPED_NUMBER_COLUMNS,
]

LEAD_KEY = ["lead_id"]
MESSAGE_ORDER = ["sent_at", "message_id"]
ID_COLUMNS = ["lead_id", "branch_id", *MESSAGE_ORDER]

LEAD_ROLES = ColumnRoles(
    drop=DROP_COLUMNS,
    number=NUMBER_COLUMNS,
    date=DATE_COLUMNS,
    category=CATEGORY_COLUMNS,
    ids=ID_COLUMNS,
)

# In ``svm_lines``, any other label or a longer index indicates a corrupt record.
LIBSVM_RULES = LineValidationRules(labels=(0, 1), index_digits=6)

IS_USABLE_SCORE = f"{is_finite('probability')} AND target IN (0, 1)"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table without repartitioning, for work that is cheap per row or shuffles first."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_empty(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether a table has no rows."""
    return read_table(spark, data_dir, table_name).isEmpty()


def leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled leads with their first 50 attributes."""
    return repartition_for_parallelism(read_table(spark, data_dir, "leads"), "lead_id")


def wide_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled leads with all their attributes."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, "wide_leads"), "lead_id"
    )


def wide_column_roles(spark: SparkSession, data_dir: str) -> ColumnRoles:
    """Load the column roles for ``wide_leads``."""
    return ColumnRoles.from_table(
        read_table(spark, data_dir, "column_roles"), ids=ID_COLUMNS
    )


def load_saved_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vocabulary that was saved as text from an older extract."""
    return read_vocabulary(spark, table_path(data_dir, "vocabulary_lines"))


def load_saved_indexer(
    spark: SparkSession, data_dir: str, df: DataFrame
) -> LabelIndexer:
    """Build an indexer for the attributes of ``df`` in the saved vocabulary.

    Nulls are treated as empty strings.
    """
    columns = LEAD_ROLES.attributes(df.columns)
    vocabulary_df = load_saved_vocabulary(spark, data_dir)
    return LabelIndexer(vocabulary_df, columns, listed_only=True, null_as_empty=True)


def csv_header(spark: SparkSession, data_dir: str) -> str:
    """Return the header of the CSV files, which have the same columns as ``wide_leads``."""
    return ",".join(read_table(spark, data_dir, "wide_leads").columns)


def svm_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid examples from the LIBSVM files."""
    return read_libsvm(spark, table_path(data_dir, "svm_lines"), rules=LIBSVM_RULES)


def latest_messages(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    """Select columns from each lead's latest message, breaking ties by highest message ID."""
    messages_df = read_table(spark, data_dir, "new_leads").selectExpr(
        *LEAD_KEY, *MESSAGE_ORDER, *columns
    )
    return get_latest_rows(messages_df, LEAD_KEY, MESSAGE_ORDER)


def valid_scores(spark: SparkSession, data_dir: str, *group_columns: str) -> DataFrame:
    """Return deduplicated scores that have a finite probability and a target of 0 or 1."""
    valid_df = read_table(spark, data_dir, "score_log").filter(IS_USABLE_SCORE)
    # Rows with the same ID are exact duplicates, so a hash aggregate removes them without a sort.
    return valid_df.selectExpr(
        "score_id", "probability", "target", *group_columns
    ).distinct()


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's files as a stream, using the table's schema."""
    return read_stream(
        spark,
        table_path(data_dir, table_name),
        read_table(spark, data_dir, table_name).schema,
    )
