"""Queries for train/test splits and ROC AUC evaluation of models and attributes."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import roc, splitting
from broadsheet.operators.numeric import NumericBlock
from broadsheet.plans import scoring
from broadsheet.queries import lead_tables as tables
from broadsheet.queries.lead_tables import LEAD_KEY
from broadsheet.sources.tables import write_table
from broadsheet.sources.workspace import new_scratch_path
from broadsheet.table import column_types


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an 80/20 train/test split and return each lead's assignment."""
    split = splitting.random_split(tables.leads(spark, data_dir), LEAD_KEY)
    stored = write_table(
        split, new_scratch_path(spark, "split-leads"), partition_by=["split"]
    )
    return stored.select("lead_id", "target", "split")


def keyed_split_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each lead a deterministic split and validation fold by hashing its ID."""
    return splitting.keyed_split(
        tables.read_table(spark, data_dir, "leads").select("lead_id"), "lead_id"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of each logged model."""
    scores = tables.valid_scores(spark, data_dir, "model_name")
    return roc.roc_auc(scores, ["model_name"], label="target")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's full ROC curve for threshold selection."""
    scores = tables.valid_scores(spark, data_dir, "model_name")
    return roc.roc_curve(scores, ["model_name"], label="target")


def roc_auc_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's exact AUC by branch to find where it underperforms."""
    group_cols = ["model_name", "branch_id"]
    return roc.roc_auc(
        tables.valid_scores(spark, data_dir, *group_cols), group_cols, label="target"
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each logged model's AUC to within 0.004 without ranking its scores."""
    scores = tables.valid_scores(spark, data_dir, "model_name")
    return roc.roc_auc_estimate(scores, ["model_name"], label="target", max_error=0.004)


def roc_auc_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC per numeric attribute of the wide table, as a baseline and leakage check."""
    wide_leads = tables.wide_leads(spark, data_dir)
    block = NumericBlock.from_roles(
        tables.wide_column_roles(spark, data_dir), column_types(wide_leads)
    )
    return roc.roc_auc_by_column(wide_leads, block, "target")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the logged model with the best mean validation AUC and report each model's test AUC."""
    scores = tables.valid_scores(spark, data_dir, "model_name", "fold")
    return scoring.select_best_model(scores, label="target")
