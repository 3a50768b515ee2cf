"""Encode raw rows as feature vectors: one-hot encoded categories followed by the numeric block."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsWriter, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from broadsheet.functions.sql import typed_literal, quoted
from broadsheet.functions.vectors import indicator_vector, width_metadata
from broadsheet.operators.cleaning import cast_target
from broadsheet.operators.indexing import LabelIndexer, slot_name
from broadsheet.operators.numeric import NumericBlock
from broadsheet.operators.reshape import explode_cells
from broadsheet.operators.vectors import assemble
from broadsheet.operators.vocabulary import filter_vocabulary
from broadsheet.roles import ColumnRoles
from broadsheet.sources.files import read_json, write_json
from broadsheet.table import Table, column_types, get_base_dataframe


def _build_indicator_column(indexer: LabelIndexer, output_column: str) -> Column:
    vector = indicator_vector(indexer.width, "_slots")
    return vector.alias(output_column, metadata=width_metadata(indexer.width))


def encode_categorical(
    frame: DataFrame, indexer: LabelIndexer, output_column: str = "categorical"
) -> DataFrame:
    """Add a sparse vector that one-hot encodes all indexed columns, with one slot per label."""
    return (
        indexer.index(frame, frame.columns)
        .selectExpr("* EXCEPT (_labels, _indexes)", f"{indexer.slots()} AS _slots")
        .select("*", _build_indicator_column(indexer, output_column))
        .drop("_slots")
    )


def training_table(
    frame: DataFrame,
    vector_column: str,
    target: str = "target",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, the target, and ``vector_column`` renamed to ``features``."""
    return frame.selectExpr(
        *map(quoted, keep), quoted(target), f"{quoted(vector_column)} AS features"
    )


class _StageWriter(MLWriter):
    """Saves a stage with the metadata a saved ``Pipeline`` needs to locate its ``load`` method."""

    def __init__(self, stage: "FeatureEncoder | FeatureLearner"):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.save(path)


class FeatureEncoder(Model, MLWritable):
    """Encodes raw rows as feature vectors with a fixed slot layout.

    Training and scoring must use the same encoder so that each slot refers to the same feature.
    """

    def __init__(
        self, indexer: LabelIndexer, numeric: NumericBlock, target: str = "target"
    ):
        super().__init__()
        self.indexer = indexer
        self.numeric = numeric
        self.target = target

    @classmethod
    def fit(
        cls, table: Table, roles: ColumnRoles, types: Mapping[str, str] | None = None
    ) -> "FeatureEncoder":
        """Learn the labels of the categorical columns, least frequent first, in a single scan.

        ``types`` overrides the table's column types, since text records are untyped.
        """
        types = types or column_types(table)
        indexer = LabelIndexer.fit(table, roles.categories(types))
        return cls(indexer, NumericBlock.from_roles(roles, types), roles.target)

    @classmethod
    def from_vocabulary(
        cls,
        vocabulary: DataFrame,
        roles: ColumnRoles,
        types: Mapping[str, str],
        null_as_empty: bool = True,
    ) -> "FeatureEncoder":
        """Build an encoder whose one-hot columns come from a saved vocabulary, not from the roles."""
        indexer = LabelIndexer(
            vocabulary, roles.kept(types), listed_only=True, null_as_empty=null_as_empty
        )
        return cls(indexer, NumericBlock.from_roles(roles, types), roles.target)

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return self.indexer.width + self.numeric.width

    def slot_ranges(self) -> list[tuple[str, range]]:
        """Return the slot range of each source column, in slot order."""
        indexer = self.indexer
        categorical = zip(indexer.columns, indexer.first_slots, indexer.sizes)
        numeric = (
            (name, slot, 1)
            for slot, name in enumerate(self.numeric.columns, indexer.width)
        )
        return [
            (name, range(start, start + n))
            for name, start, n in (*categorical, *numeric)
        ]

    def encode(
        self, table: Table, keep: Sequence[str] = (), strict: bool = True
    ) -> DataFrame:
        """Encode every row, without a shuffle unless ``LabelIndexer`` needs one.

        The result has the ``keep`` columns plus the following, which Spark computes only if they
        are used:

        * ``label``, if the table has the target: the target as a double, or 0 if it is invalid;
        * ``categorical`` and ``numeric``, the two blocks, and ``features``, their concatenation;
        * ``unseen``, if not ``strict``: the out-of-vocabulary labels, with their columns.

        If ``strict``, an unseen label fails the job with an error that names the label.
        """
        column_order, values = self.numeric.values(table)
        projection = [
            *(expr(quoted(name)) for name in keep),
            expr(f"{self.indexer.labels(table)} AS _labels"),
            values.alias("_values"),
        ]
        if self.target in table.columns:
            projection.append(cast_target(table, self.target).alias("label"))
        unseen = [] if strict else [f"{self.indexer.unseen()} AS unseen"]
        slots = (
            self.indexer.slots() if strict else f"array_compact({self.indexer.slots()})"
        )
        return (
            self.indexer.look_up(get_base_dataframe(table).select(*projection), strict)
            .selectExpr("* EXCEPT (_labels, _indexes)", *unseen, f"{slots} AS _slots")
            .select("*", _build_indicator_column(self.indexer, "categorical"))
            .drop("_slots")
            .transform(self.numeric.scale, column_order, "numeric")
            .transform(assemble, ["categorical", "numeric"], "features")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # A target column already named "label" is replaced by its numeric value.
        keep = [name for name in dataset.columns if not name == self.target == "label"]
        return self.encode(dataset, keep)

    def layout(self, positions: DataFrame | None = None) -> DataFrame:
        """Describe each slot as a row of ``slot, block, column_name, label, slot_name``.

        A vocabulary file may list a label twice, which leaves the earlier slot unused. Pass the
        file's ``positions`` to include those slots too.
        """
        indexer = self.indexer
        vocabulary = indexer.vocabulary if positions is None else positions
        entries = filter_vocabulary(vocabulary, indexer.columns)
        first_slots = typed_literal(
            dict(zip(indexer.columns, indexer.first_slots)), "map<string, int>"
        )
        categorical = entries.selectExpr(
            f"int({first_slots}[column_name] + idx) AS slot",
            "'categorical' AS block",
            "column_name",
            "label",
            f"{slot_name('label')} AS slot_name",
        )
        names = typed_literal(list(self.numeric.columns), "array<string>")
        numeric = (
            entries.sparkSession.range(1, numPartitions=1)
            .selectExpr(f"posexplode({names}) AS (position, name)")
            .selectExpr(
                f"position + {indexer.width}",
                "'numeric'",
                "name",
                "string(NULL)",
                "name",
            )
        )
        return categorical.union(numeric)

    def slot_usage(self, table: Table) -> DataFrame:
        """Count the rows with a nonzero value in each used ``slot``, ignoring unseen labels."""
        column_order, values = self.numeric.values(table)
        labels = expr(f"{self.indexer.labels(table)} AS _labels")
        packed = get_base_dataframe(table).select(labels, values.alias("_values"))
        indexed = self.indexer.look_up(packed, strict=False)
        first_slot = {name: slots.start for name, slots in self.slot_ranges()}
        slot_offsets = typed_literal(
            self.indexer.first_slots + [first_slot[n] for n in column_order],
            "array<int>",
        )
        is_categorical = f"position < {len(self.indexer.columns)}"
        return (
            indexed.selectExpr(
                "concat(CAST(_indexes AS ARRAY<DOUBLE>), _values) AS cells"
            )
            .transform(explode_cells, "cells", "cell")
            .filter(f"IF({is_categorical}, cell IS NOT NULL, cell != 0)")
            .groupBy(
                expr(
                    f"{slot_offsets}[position] + IF({is_categorical}, int(cell), 0) AS slot"
                )
            )
            .agg(expr("count(*) AS n_nonzero"))
        )

    def save(self, path: str) -> None:
        """Save the encoder to a new directory, with the vocabulary as Parquet so no label is lost."""
        vocabulary = self.indexer.vocabulary
        vocabulary.write.parquet(f"{path}/vocabulary.parquet")
        config = {
            "categories": self.indexer.columns,
            "null_as_empty": self.indexer.null_as_empty,
            "numeric": list(self.numeric.columns),
            "dates": list(self.numeric.dates),
            "target": self.target,
        }
        write_json(vocabulary.sparkSession, f"{path}/encoder.json", config)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def load(cls, path: str, spark: SparkSession | None = None) -> "FeatureEncoder":
        """Load an encoder written by ``save``, using the active session by default."""
        spark = spark or SparkSession.active()
        config = read_json(spark, f"{path}/encoder.json")
        vocabulary = spark.read.parquet(f"{path}/vocabulary.parquet")
        indexer = LabelIndexer(
            vocabulary, config["categories"], null_as_empty=config["null_as_empty"]
        )
        return cls(
            indexer, NumericBlock(config["numeric"], config["dates"]), config["target"]
        )


class FeatureLearner(Estimator, MLWritable):
    """Estimator that wraps ``FeatureEncoder.fit`` as a stage of an ML ``Pipeline``."""

    def __init__(self, roles: ColumnRoles):
        super().__init__()
        self.roles = roles

    def _fit(self, dataset: DataFrame) -> FeatureEncoder:
        return FeatureEncoder.fit(dataset, self.roles)

    def save(self, path: str) -> None:
        """Save the column roles to a new directory."""
        columns_by_role = {
            role: sorted(names) for role, names in asdict(self.roles).items()
        }
        roles = {**columns_by_role, "target": self.roles.target}
        write_json(SparkSession.active(), f"{path}/roles.json", roles)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def load(cls, path: str) -> "FeatureLearner":
        """Load a stage written by ``save``."""
        return cls(
            ColumnRoles(**read_json(SparkSession.active(), f"{path}/roles.json"))
        )
