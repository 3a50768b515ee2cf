"""Binary classifiers from MLlib, fitted on a ``features`` vector and a label.

Label 1 is class 1 and anything else is class 0. Training scans its input many times, so pass a
materialized DataFrame. Small training sets are fitted by MLlib. Large ones use a NumPy
implementation of the same algorithm on the executors, which has more overhead per job but a much
lower cost per row.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from types import SimpleNamespace

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id

from broadsheet.functions.sql import quoted
from broadsheet.functions.vectors import declared_width
from broadsheet.operators.forests import ForestSettings, grow_forests
from broadsheet.operators.matrices import TrainingSet
from broadsheet.operators.perceptrons import fit_weights
from broadsheet.operators.saved_forests import save_forest
from broadsheet.operators.splitting import SEED
from broadsheet.sources.workspace import (
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
)

Classifier = RandomForestClassificationModel | MultilayerPerceptronClassificationModel

# Output only the probabilities. Each extra output column would evaluate the model again.
_OUTPUTS = {
    "probabilityCol": "_probabilities",
    "rawPredictionCol": "",
    "predictionCol": "",
}

_PASSES_PER_CHECKPOINT = 25
_BLOCK_ROWS = 512

# MLlib's per-row overhead is roughly the cost of 100 extra features.
_ROW_OVERHEAD_CELLS = 100
LARGE_TRAINING_CELLS = 25_000_000


class _LazyForestModel(RandomForestClassificationModel):
    """An MLlib random forest model that creates the Python wrappers for its trees lazily.

    The standard model creates them eagerly, which costs about 2,000 JVM calls per forest.
    """

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        return super().trees


class _LazyForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _LazyForestModel:
        return _LazyForestModel(java_model)


class _PrefittedPerceptronModel(MultilayerPerceptronClassificationModel):
    """An MLlib model with weights from ``fit_weights``. Its summary covers only the loss history."""

    losses: list[float]

    def summary(self) -> SimpleNamespace:
        return SimpleNamespace(
            objectiveHistory=self.losses, totalIterations=len(self.losses) - 1
        )


class _UntrainedPerceptron(MultilayerPerceptronClassifier):
    def _create_model(self, java_model) -> _PrefittedPerceptronModel:
        return _PrefittedPerceptronModel(java_model)


def feature_width(examples: DataFrame) -> int:
    """Return the length of the ``features`` vectors, from metadata if available."""
    width = declared_width(examples, "features")
    if width is not None:
        return width
    first_row = examples.select("features").first()
    return first_row.features.size if first_row else 0


def partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]


def training_set(examples: DataFrame, label: str) -> TrainingSet:
    """Build a training set with a binary label.

    Declaring two classes in the metadata avoids a scan and works even if only one class occurs.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    train_df = examples.select(
        expr(f"double({quoted(label)} <=> 1)").alias("label", metadata=label_metadata),
        "features",
    )
    train = TrainingSet.measure(train_df, feature_width(examples))
    if train.n_rows == 0:
        raise ValueError("There are no examples to train on")
    if train.width == 0:
        raise ValueError("The examples have no features to train on")
    return train


def _is_large(n_rows: int, width: int) -> bool:
    return n_rows * (width + _ROW_OVERHEAD_CELLS) > LARGE_TRAINING_CELLS


def should_use_array_trainer(examples: TrainingSet, n_rows: int) -> bool:
    """Return whether to use ``grow_forests`` at this size. Only MLlib supports nominal features."""
    feature_attrs = (
        examples.rows.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    )
    return _is_large(n_rows, examples.width) and "nominal" not in feature_attrs


def fit_random_forest(
    examples: DataFrame,
    settings: ForestSettings = ForestSettings(),
    label: str = "label",
    seed: int = SEED,
) -> RandomForestClassificationModel:
    """Fit a random forest. Raises ``ValueError`` if there are no rows or no features."""
    spark = examples.sparkSession
    train = training_set(examples, label)
    estimator = _LazyForestClassifier(
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        impurity=settings.impurity,
        cacheNodeIds=True,
        checkpointInterval=_PASSES_PER_CHECKPOINT,
        seed=seed,
        **_OUTPUTS,
    )
    # On every pass, MLlib reads about 8 bytes per cell of the partitions assigned to a core.
    cores = spark.sparkContext.defaultParallelism
    if not should_use_array_trainer(
        train, max(train.n_rows // cores, *train.sizes.values())
    ):
        # The node ID cache is checkpointed to the shared directory during long fits.
        get_checkpoint_dir(spark)
        return estimator.fit(train.rows)
    (forest,) = grow_forests(train, [settings], seed, cores)
    model_path = new_scratch_path(spark, "forest")
    save_forest(spark, forest, estimator, model_path)
    return RandomForestClassificationModel.load(model_path)


def _balance_blocks(examples: TrainingSet) -> tuple[DataFrame, int]:
    """Repartition evenly and choose the block size that best fills each partition's last block.

    MLlib averages the loss over blocks, so rows in a partial block would be overweighted.
    """
    df, sizes = examples.rows, list(examples.sizes.values())
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(len(sizes), min(cores, math.ceil(sum(sizes) / _BLOCK_ROWS)))
    balanced_df = materialize(df.repartition(n_partitions))
    sizes = partition_sizes(balanced_df)
    max_block_size = min(max(sizes), _BLOCK_ROWS)
    candidates = range(max_block_size, max_block_size // 4, -1)
    return balanced_df, min(
        candidates, key=lambda block_size: sum(-size % block_size for size in sizes)
    )


def fit_multilayer_perceptron(
    examples: DataFrame,
    hidden_units: int = 100,
    max_iterations: int = 500,
    tolerance: float = 1e-5,
    label: str = "label",
    seed: int = SEED,
) -> MultilayerPerceptronClassificationModel:
    """Fit an MLP with one hidden layer. Raises ``ValueError`` if there are no rows or features."""
    train = training_set(examples, label)
    params = {
        "layers": [train.width, hidden_units, 2],
        "tol": tolerance,
        "seed": seed,
        **_OUTPUTS,
    }
    if not _is_large(train.n_rows, train.width):
        balanced_df, block_size = _balance_blocks(train)
        estimator = MultilayerPerceptronClassifier(blockSize=block_size, **params)
        return estimator.setMaxIter(max_iterations).fit(balanced_df)
    # With maxIter=0, MLlib only initializes weights or wraps the given ones, but still needs a row.
    initializer = _UntrainedPerceptron(maxIter=0, **params)
    single_row_df = materialize(train.rows.limit(1))
    initial_weights = initializer.fit(single_row_df).weights.toArray()
    weights, losses = fit_weights(
        train, hidden_units, initial_weights, max_iterations, tolerance
    )
    model = initializer.setInitialWeights(Vectors.dense(weights)).fit(single_row_df)
    model.clear(model.initialWeights)
    model.set(model.maxIter, max_iterations)
    model.losses = losses
    return model


def score(df: DataFrame, model: Classifier) -> DataFrame:
    """Add the model's ``probability`` of class 1, and a ``prediction`` of 1 if it exceeds 0.5."""
    probability = vector_to_array(expr(quoted(model.getProbabilityCol())))[1]
    input_columns = (expr(quoted(name)) for name in df.columns)
    scored_df = model.transform(df).select(
        *input_columns, probability.alias("probability")
    )
    return scored_df.selectExpr("*", "double(probability > 0.5D) AS prediction")


def loss_history(model: MultilayerPerceptronClassificationModel) -> list[float]:
    """Return the mean cross-entropy initially and after each iteration, including stalled ones."""
    return model.summary().objectiveHistory


def column_importances(
    spark: SparkSession,
    model: RandomForestClassificationModel,
    slot_ranges: Sequence[tuple[str, range]],
) -> list[float]:
    """Return each source column's share of the forest's impurity decrease, or 0 if no tree splits.

    A split contributes its gain times the weight of the rows that reach it. MLlib's feature
    importances normalize each tree first, so the nodes are read from the saved model instead.
    """
    model_path = new_scratch_path(spark, "forest-nodes")
    model.save(model_path)
    impurity_decrease_df = (
        spark.read.parquet(f"{model_path}/data")
        .select("nodeData.*")
        .filter("leftChild >= 0")
        .groupBy("split.featureIndex")
        .agg(
            expr(
                "sum(gain * aggregate(impurityStats, 0D, (total, weight) -> total + weight))"
            )
        )
    )
    column_totals = [0.0] * len(slot_ranges)
    slot_ends = [slots.stop for _, slots in slot_ranges]
    for slot, decrease in sorted(impurity_decrease_df.collect()):
        column_totals[bisect_right(slot_ends, slot)] += decrease
    grand_total = sum(column_totals) or 1.0
    return [total / grand_total for total in column_totals]
