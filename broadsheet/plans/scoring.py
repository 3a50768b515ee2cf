"""Batch scoring of raw rows with a random forest, and model selection from logged scores."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from broadsheet.functions.sql import quoted
from broadsheet.operators.encoding import FeatureEncoder
from broadsheet.operators.models import (
    ForestSettings,
    column_importances,
    fit_random_forest,
    score,
)
from broadsheet.operators.roc import roc_auc
from broadsheet.operators.splitting import SEED
from broadsheet.plans.preprocess import write_quarantine
from broadsheet.roles import ColumnRoles
from broadsheet.sources.csv import CsvExtract
from broadsheet.sources.files import read_json, write_json
from broadsheet.sources.lines import LINE_KEY
from broadsheet.sources.tables import create_literal_table, write_table
from broadsheet.sources.vocabulary import read_vocabulary
from broadsheet.sources.workspace import materialize
from broadsheet.table import Table

IMPORTANCE_SCHEMA = "column_name string, n_slots int, importance double"


@dataclass(frozen=True)
class Scorer:
    """A random forest model and the feature encoder it was trained with."""

    encoder: FeatureEncoder
    model: RandomForestClassificationModel

    @classmethod
    def fit(
        cls,
        table: Table,
        roles: ColumnRoles,
        settings: ForestSettings = ForestSettings(),
        seed: int = SEED,
        encoder: FeatureEncoder | None = None,
    ) -> "Scorer":
        """Fit on all rows of a raw table, which must not be empty. Target 1 is the positive class.

        If no ``encoder`` is given, one is fitted on the same table.
        """
        encoder = encoder or FeatureEncoder.fit(table, roles)
        examples = materialize(encoder.encode(table).select("label", "features"))
        return cls(encoder, fit_random_forest(examples, settings, seed=seed))

    def score(
        self, table: Table, keep: Sequence[str], with_features: bool = False
    ) -> DataFrame:
        """Return ``keep`` columns with ``status``, ``probability``, ``prediction`` and ``unseen``.

        Rows with a label not seen in training get status ``unseen_label`` and null scores.
        """
        scored = score(self.encoder.encode(table, keep, strict=False), self.model)
        output_columns = ["probability", "prediction", *["features"] * with_features]
        return scored.selectExpr(
            *map(quoted, keep),
            "IF(size(unseen) = 0, 'scored', 'unseen_label') AS status",
            *(
                f"IF(size(unseen) = 0, {name}, NULL) AS {name}"
                for name in output_columns
            ),
            "unseen",
        )

    def column_importance(self) -> DataFrame:
        """Return each source column's ``n_slots`` and its share of the total impurity decrease."""
        slot_ranges = self.encoder.slot_ranges()
        importances = column_importances(self._spark, self.model, slot_ranges)
        rows = (
            {"column_name": name, "n_slots": len(slots), "importance": importance}
            for (name, slots), importance in zip(slot_ranges, importances)
        )
        return create_literal_table(self._spark, rows, IMPORTANCE_SCHEMA)

    def save(self, path: str) -> None:
        """Save the encoder and the model to a new directory."""
        self.encoder.save(f"{path}/encoder")
        self.model.save(f"{path}/model")
        write_json(self._spark, f"{path}/scorer.json", {"width": self.encoder.width})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorer":
        """Load a scorer. Fail if ``scorer.json``, which marks a complete ``save``, is missing."""
        read_json(spark, f"{path}/scorer.json")
        model = RandomForestClassificationModel.load(f"{path}/model")
        return cls(FeatureEncoder.load(f"{path}/encoder", spark), model)

    @property
    def _spark(self) -> SparkSession:
        return self.encoder.indexer.vocabulary.sparkSession


def score_new_rows(
    df: DataFrame, scorer_path: str, output_path: str, keep: Sequence[str]
) -> DataFrame:
    """Score rows with a saved scorer and write the ``scores`` and ``quarantine`` tables.

    Returns:
        The scores, read back from storage. Quarantined rows are included, with their status.
    """
    scored = materialize(Scorer.load(df.sparkSession, scorer_path).score(df, keep))
    write_quarantine(scored, f"{output_path}/quarantine", keep)
    return write_table(scored.drop("unseen"), f"{output_path}/scores")


def train_on_extract(
    spark: SparkSession,
    input_path: str,
    vocabulary_path: str,
    scorer_path: str,
    roles: ColumnRoles,
    header: str | None = None,
) -> None:
    """Fit a random forest on all records of a CSV extract and save it with its feature encoder."""
    extract = CsvExtract(spark, input_path, header)
    vocabulary = read_vocabulary(spark, vocabulary_path)
    encoder = FeatureEncoder.from_vocabulary(vocabulary, roles, extract.types)
    Scorer.fit(extract.records(), roles, encoder=encoder).save(scorer_path)


def score_extract(
    spark: SparkSession,
    input_path: str,
    scorer_path: str,
    output_path: str,
    id_columns: Sequence[str],
    header: str | None = None,
) -> DataFrame:
    """Score a CSV extract using a saved scorer's feature layout, even if column types have changed.

    Writes the ``id_columns`` and probability of each scored record to ``scores``, as CSV with a
    header. Unseen labels from the remaining records are written to ``quarantine``.

    Returns:
        Each record's line key, ``id_columns`` as strings, and ``Scorer.score`` output with features.
    """
    records = (
        CsvExtract(spark, input_path, header)
        .records(numbered=True)
        .with_columns(id_columns)
    )
    keep = [*LINE_KEY, *id_columns]
    scored = materialize(
        Scorer.load(spark, scorer_path).score(records, keep, with_features=True)
    )
    write_quarantine(scored, f"{output_path}/quarantine", keep)
    probabilities = scored.filter("status = 'scored'").select(
        *map(quoted, id_columns), "probability"
    )
    csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    probabilities.write.csv(f"{output_path}/scores", header=True, **csv_options)
    return scored


def select_best_model(
    scores: DataFrame, model_column: str = "model_name", label: str = "label"
) -> DataFrame:
    """Summarize each model's AUC across validation folds and flag the model with the highest mean.

    Rows with a null ``fold`` are holdout scores. They yield ``test_auc`` but do not affect selection.
    Means are rounded to nine decimals for comparison, with ties broken by ascending model name.
    """
    validation_auc_sql = "IF(fold IS NULL, NULL, auc)"
    summary = materialize(
        roc_auc(scores, [model_column, "fold"], label=label)
        .groupBy(quoted(model_column))
        .agg(
            expr(f"int(count({validation_auc_sql})) AS n_folds"),
            expr(f"avg({validation_auc_sql}) AS mean_auc"),
            expr(f"min({validation_auc_sql}) AS min_auc"),
            expr(f"max({validation_auc_sql}) AS max_auc"),
            expr("max(IF(fold IS NULL, auc, NULL)) AS test_auc"),
        )
    )
    candidates = summary.filter("mean_auc IS NOT NULL")
    best_row = candidates.orderBy(
        expr("-round(mean_auc, 9)"), quoted(model_column)
    ).first()
    is_best = (
        expr(quoted(model_column)).eqNullSafe(best_row[0]) if best_row else lit(False)
    )
    return summary.withColumn("is_best", is_best)
