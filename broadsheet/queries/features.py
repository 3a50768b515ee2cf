"""Queries that build lead feature vectors. Most return one row per non-zero vector slot."""

from pyspark.ml.feature import Binarizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, unwrap_udt

from broadsheet.functions.sql import array_of
from broadsheet.operators import auditing, cleaning, encoding, numeric, vectors
from broadsheet.operators import one_hot as indicators
from broadsheet.operators.encoding import FeatureEncoder, FeatureLearner
from broadsheet.operators.indexing import LabelIndexer, UnseenLabelError, add_indexes
from broadsheet.operators.one_hot import OneHotResult
from broadsheet.operators.reshape import explode_vectors, with_column_names
from broadsheet.operators.vocabulary import filter_vocabulary
from broadsheet.plans import preprocess as jobs
from broadsheet.queries import lead_tables as tables
from broadsheet.queries.lead_tables import (
    CATEGORY_COLUMNS,
    FEATURE_COLUMNS,
    LEAD_KEY,
    LEAD_ROLES,
    OCCUPATION,
    TOWN,
    TYPED_NUMBER_COLUMNS,
    attributes,
    table_path,
)
from broadsheet.sources.tables import repartition_for_parallelism, write_table
from broadsheet.sources.vocabulary import last_positions, read_positions
from broadsheet.sources.workspace import new_scratch_path, materialize_as_parquet
from broadsheet.table import column_types


def _explode_labelled_vectors(examples: DataFrame) -> DataFrame:
    exploded = explode_vectors(examples, ["lead_id", "target"])
    return exploded.select("lead_id", "slot", "target", "value")


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the CSV extract with the saved vocabulary and write it in LIBSVM format."""
    examples = jobs.preprocess(
        spark,
        table_path(data_dir, "csv_lines"),
        table_path(data_dir, "vocabulary_lines"),
        new_scratch_path(spark, "examples"),
        tables.wide_column_roles(spark, data_dir),
        tables.csv_header(spark, data_dir),
        keep_result=True,
    )
    return explode_vectors(examples, ["line_id", "label"]).select(
        "line_id", "slot", "label", "value"
    )


def preprocess_unseen_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the later CSV extract and return all unseen labels with the job's error."""
    job_args = {
        "input_path": table_path(data_dir, "later_csv_lines"),
        "vocabulary_path": table_path(data_dir, "vocabulary_lines"),
        "roles": tables.wide_column_roles(spark, data_dir),
        "header": tables.csv_header(spark, data_dir),
    }
    error = None
    try:
        jobs.preprocess(
            spark, output_path=new_scratch_path(spark, "later-examples"), **job_args
        )
    except UnseenLabelError as exc:
        error = str(exc)
    return jobs.find_unseen_labels(spark, **job_args).withColumn(
        "error", lit(error).cast("string")
    )


def preprocess_fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a vocabulary for the leads, and write their feature vectors as LIBSVM."""
    leads = tables.leads(spark, data_dir)
    output_dir = new_scratch_path(spark, "lead-examples")
    return _explode_labelled_vectors(
        jobs.preprocess_table(leads, output_dir, LEAD_ROLES, LEAD_KEY, as_libsvm=True)
    )


def preprocess_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a vocabulary for the wide table, and write its feature vectors as Parquet."""
    wide_leads = tables.wide_leads(spark, data_dir)
    roles = tables.wide_column_roles(spark, data_dir)
    return _explode_labelled_vectors(
        jobs.preprocess_table(
            wide_leads, new_scratch_path(spark, "wide-features"), roles, LEAD_KEY
        )
    )


def preprocess_numeric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the leads with numeric features only and read the table back."""
    examples = jobs.numeric_features(
        tables.leads(spark, data_dir), LEAD_ROLES, LEAD_KEY
    )
    return _explode_labelled_vectors(
        write_table(examples, new_scratch_path(spark, "numeric-features"))
    )


def write_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full feature vectors as Parquet, which preserves lead IDs, and read them back."""
    leads = tables.leads(spark, data_dir)
    output_dir = new_scratch_path(spark, "lead-features")
    return _explode_labelled_vectors(
        jobs.preprocess_table(leads, output_dir, LEAD_ROLES, LEAD_KEY)
    )


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training table with each lead's target and only its categorical features."""
    leads = tables.leads(spark, data_dir)
    encoded = FeatureEncoder.fit(leads, LEAD_ROLES).encode(leads, LEAD_KEY)
    labelled = encoded.withColumnRenamed("label", "target")
    return _explode_labelled_vectors(
        encoding.training_table(labelled, "categorical", keep=LEAD_KEY)
    )


def encode_numerical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the numeric features of the cleaned leads, selecting columns by data type only."""
    cleaned = cleaning.clean(tables.leads(spark, data_dir), LEAD_ROLES)
    return explode_vectors(numeric.encode_numerical(cleaned), LEAD_KEY, "numeric")


def assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each lead's one-hot vector with its zero-filled, unscaled counts and amounts."""
    leads = cleaning.fill_missing(tables.leads(spark, data_dir))
    encoded = encoding.encode_categorical(
        leads, LabelIndexer.fit(leads, CATEGORY_COLUMNS)
    )
    return explode_vectors(
        vectors.assemble(encoded, ["categorical", *TYPED_NUMBER_COLUMNS]), LEAD_KEY
    )


def fit_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the encoder with Spark ML's ``Binarizer`` to flag each lead's features above 0.5."""
    binarizer = Binarizer(inputCol="features", outputCol="flags", threshold=0.5)
    encoded = vectors.fit_transform(
        tables.leads(spark, data_dir), [FeatureLearner(LEAD_ROLES), binarizer]
    )
    return explode_vectors(encoded, LEAD_KEY, "flags").drop("value")


def _describe_active_slots(encoded: OneHotResult, columns: list[str]) -> DataFrame:
    """Return each one-hot vector's size and the index and name of its active slot, if any."""
    columns = [name for name in columns if name not in encoded.refused]
    unwrapped = encoded.rows.withColumns(
        {name: unwrap_udt(f"{name}_vec") for name in columns}
    )
    struct_template = "struct({0}.size, get({0}.indices, 0) AS slot)"
    slots_expr = array_of(
        map(struct_template.format, columns), "struct<size int, slot int>"
    )
    return (
        unwrapped.selectExpr(*LEAD_KEY, f"posexplode({slots_expr}) AS (position, cell)")
        .selectExpr(*LEAD_KEY, "position", "cell.*")
        .transform(with_column_names, columns)
        .join(
            materialize_as_parquet(encoded.slots, "slot-names"),
            ["column_name", "slot"],
            "left",
        )
        .selectExpr(*LEAD_KEY, "column_name", "size", "slot AS hot_slot", "slot_name")
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each categorical column, dropping the slot for its least frequent label."""
    leads = tables.leads(spark, data_dir).selectExpr(*LEAD_KEY, *CATEGORY_COLUMNS)
    indexer = LabelIndexer.fit(
        leads, CATEGORY_COLUMNS, rarest_first=False, null_as_empty=True
    )
    indexed = add_indexes(leads, indexer, suffix="")
    return _describe_active_slots(
        indicators.one_hot(indexed, CATEGORY_COLUMNS, indexer.vocabulary),
        CATEGORY_COLUMNS,
    )


def one_hot_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode already indexed categorical columns into vectors with named slots.

    Eight columns are indexed with the saved vocabulary, and town and branch by frequency.
    Branch labels are not passed to the encoder, so those slots are named by index.
    """
    vocab_columns = [*attributes(2, 3), *attributes(5, 9), *attributes(11, 11)]
    leads = tables.leads(spark, data_dir).select(
        *LEAD_KEY, *vocab_columns, TOWN, "branch_id"
    )
    positions = read_positions(spark, table_path(data_dir, "vocabulary_lines"))
    saved_indexer = LabelIndexer(
        last_positions(positions), vocab_columns, listed_only=True, null_as_empty=True
    )
    fitted_indexer = LabelIndexer.fit(leads, [TOWN, "branch_id"], rarest_first=False)
    indexed = add_indexes(
        add_indexes(leads, saved_indexer, suffix=""), fitted_indexer, suffix=""
    )

    labels = filter_vocabulary(positions, vocab_columns).unionByName(
        filter_vocabulary(fitted_indexer.vocabulary, [TOWN]), allowMissingColumns=True
    )
    columns = saved_indexer.columns + fitted_indexer.columns
    return _describe_active_slots(
        indicators.one_hot(indexed, columns, labels, drop_last=False), columns
    )


def encode_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one-hot vectors for the categories, town and occupation, and list the active slots."""
    leads = tables.leads(spark, data_dir)
    output_dir = new_scratch_path(spark, "categorical-features")
    indexer = LabelIndexer.fit(leads, [*CATEGORY_COLUMNS, TOWN, OCCUPATION])
    indexer.vocabulary.write.parquet(f"{output_dir}/vocabulary.parquet")
    encoded = encoding.encode_categorical(leads, indexer).select(
        *LEAD_KEY, "categorical"
    )
    return (
        write_table(encoded, f"{output_dir}/features")
        .select(*LEAD_KEY, unwrap_udt("categorical").alias("vector"))
        .selectExpr(*LEAD_KEY, "vector.size", "vector.indices AS slots")
    )


def normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize each finite embedding and return one row per slot, including zeros."""
    embeddings = repartition_for_parallelism(
        tables.read_table(spark, data_dir, "embeddings"), "vec_id"
    )
    normalized = vectors.normalize(
        vectors.to_finite_vectors(embeddings, "embedding"), "features", "unit"
    )
    return normalized.select(
        "vec_id", posexplode(vector_to_array(col("unit"))).alias("slot", "value")
    )


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table's feature layout, with the number of non-zero values per slot."""
    wide_leads = tables.wide_leads(spark, data_dir)
    positions = read_positions(spark, table_path(data_dir, "vocabulary_lines"))
    encoder = FeatureEncoder.from_vocabulary(
        last_positions(positions),
        tables.wide_column_roles(spark, data_dir),
        column_types(wide_leads),
    )
    layout = encoder.layout(positions).join(
        encoder.slot_usage(wide_leads), "slot", "left"
    )
    return write_table(
        layout.fillna(0, ["n_nonzero"]), new_scratch_path(spark, "feature-layout")
    )


def norm_share_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of the wide table dominate after row-wise L2 normalization."""
    wide_leads = tables.wide_leads(spark, data_dir)
    block = numeric.NumericBlock.from_roles(
        tables.wide_column_roles(spark, data_dir), column_types(wide_leads)
    )
    return auditing.norm_shares(wide_leads, block)


def encode_new_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an encoder on the leads, save it and use it to encode each new lead's latest message.

    Leads with labels unseen during training are quarantined and excluded from the result.
    """
    output_dir = new_scratch_path(spark, "new-lead-features")
    FeatureEncoder.fit(tables.leads(spark, data_dir), LEAD_ROLES).save(
        f"{output_dir}/encoder"
    )
    id_columns = ["lead_id", "message_id"]
    latest = tables.latest_messages(spark, data_dir, FEATURE_COLUMNS)
    encoded = jobs.encode_new_rows(
        latest, f"{output_dir}/encoder", output_dir, id_columns
    )
    return explode_vectors(encoded, id_columns).select(
        "lead_id", "slot", "message_id", "value"
    )
