"""Queries for individual cleaning steps, the full cleaning pipeline and data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions import dates
from broadsheet.operators import auditing, cleaning
from broadsheet.queries import lead_tables as tables
from broadsheet.queries.lead_tables import (
    DATE_COLUMNS,
    DROP_COLUMNS,
    LEAD_KEY,
    LEAD_ROLES,
    NUMBER_COLUMNS,
)
from broadsheet.sources.tables import write_table
from broadsheet.sources.workspace import new_scratch_path
from broadsheet.table import columns_of_type


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lead columns that have the ``drop`` role."""
    leads = tables.read_table(spark, data_dir, "leads")
    roles = tables.wide_column_roles(spark, data_dir)
    return cleaning.drop_columns(leads, roles.having("drop", leads.columns))


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the lead columns with numeric types, excluding ``DROP_COLUMNS`` and the target."""
    leads = tables.read_table(spark, data_dir, "leads")
    return cleaning.select_by_type(
        leads, ["int", "bigint", "double"], exclude=[*DROP_COLUMNS, "target"]
    )


def cast_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric string columns and the target to double. Unparseable values become null."""
    columns = [*NUMBER_COLUMNS, "target"]
    leads = tables.leads(spark, data_dir).selectExpr(*LEAD_KEY, *columns)
    return cleaning.cast_doubles(leads, columns)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric lead columns and replace null, NaN and infinity with 0."""
    leads = tables.read_table(spark, data_dir, "leads")
    return cleaning.fill_missing(
        cleaning.select_by_type(leads, ["int", "bigint", "double"])
    )


def month_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each lead's dates as months since January 1900, as used in the feature vectors."""
    return cleaning.encode_dates(
        tables.leads(spark, data_dir).selectExpr(*LEAD_KEY, *DATE_COLUMNS), DATE_COLUMNS
    )


def encode_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three encodings of each lead's dates, with a flag for whether each date parsed."""
    encoders = {
        "month_ordinal": dates.month_ordinal,
        "epoch_day": dates.epoch_day,
        "second_of_day": dates.second_of_day,
    }
    return cleaning.date_encodings(
        tables.leads(spark, data_dir), DATE_COLUMNS, encoders, keep=LEAD_KEY
    )


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unused columns, parse numbers and dates, zero-fill missing values and save the leads."""
    cleaned = cleaning.clean(tables.leads(spark, data_dir), LEAD_ROLES)
    return write_table(cleaned, new_scratch_path(spark, "clean-leads"))


def text_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of the wide table to help assign column roles."""
    wide_leads = tables.wide_leads(spark, data_dir)
    return auditing.audit_text_columns(
        wide_leads, columns_of_type(wide_leads, ["string"])
    )


def cast_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw value that fails to parse and is silently replaced with 0 during cleaning."""
    return auditing.cast_failures(
        tables.leads(spark, data_dir), NUMBER_COLUMNS, DATE_COLUMNS
    )


def fill_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count original and imputed zeros in each numeric column of the wide table."""
    wide_leads = tables.wide_leads(spark, data_dir)
    roles = tables.wide_column_roles(spark, data_dir)
    number_columns = set(roles.having("number", wide_leads.columns))
    excluded = {*LEAD_KEY, *roles.having("drop", wide_leads.columns)}
    columns = [
        name
        for name, dtype in wide_leads.dtypes
        if name not in excluded
        and (name in number_columns or dtype in ("int", "bigint", "double"))
    ]
    return auditing.fill_report(wide_leads, columns)


def date_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads and positives by month for each date column to assess its predictive value."""
    return auditing.month_counts(tables.leads(spark, data_dir), DATE_COLUMNS, "target")
