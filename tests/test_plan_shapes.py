"""Tests for physical plan properties that determine whether jobs scale to a large cluster."""

import re
import uuid

import pytest

from broadsheet.operators.encoding import FeatureEncoder
from broadsheet.operators.profiling import capped_distinct_counts
from broadsheet.queries import evaluation, features, profiling, vocabulary
from broadsheet.queries import lead_tables as tables
from broadsheet.roles import ColumnRoles
from broadsheet.sources.lines import TextFiles
from tests.support import settings

UNSCALABLE_PLAN_PATTERN = "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition"


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        untruncated_conf = {"spark.sql.debug.maxToStringFields": "9999"}
        with settings(
            spark, {**untruncated_conf, "spark.sql.maxMetadataStringLength": "9999"}
        ):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        evaluation.roc_auc_by_branch,
        evaluation.roc_auc_by_column,
        evaluation.roc_curve,
        features.norm_share_by_column,
        features.one_hot,
        profiling.capped_distinct,
        profiling.frequent_labels_approx,
        profiling.profile_by_branch,
        vocabulary.index_by_frequency,
        vocabulary.vocabulary_coverage,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, awkward, plan_of, query
):
    assert not re.findall(UNSCALABLE_PLAN_PATTERN, plan_of(query(spark, awkward)))


def test_scan_prunes_unused_columns(spark, awkward, plan_of):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", plan_of(features.training_table(spark, awkward))
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "lead_id",
        *tables.CATEGORY_COLUMNS,
        "target",
    ]


def test_file_name_filter_is_pushed_down_to_scan(spark, awkward, plan_of):
    lines_df = TextFiles(spark, tables.table_path(awkward, "csv_lines")).lines(
        ["a", "it's"]
    )
    assert "In(file_name, [a,it's])" in plan_of(lines_df)


@pytest.mark.parametrize("n_labels", [5, 1000])
def test_job_count_does_not_grow_with_column_count(spark, plan_of, n_labels):
    def count_jobs(n_categories):
        names = [f"c{i}" for i in range(n_categories + n_categories // 3 * 2)]
        exprs = (f"string(id % {n_labels}) AS {name}" for name in names)
        df = spark.range(0, 1000, 1, 2).selectExpr(*exprs)
        others = names[n_categories:]
        roles = ColumnRoles(
            category=names[:n_categories], number=others[::2], date=others[1::2]
        )
        sc = spark.sparkContext
        job_groups = [str(uuid.uuid4()) for _ in range(2)]
        sc.setJobGroup(job_groups[0], "profiling and fitting")
        capped_distinct_counts(df, names).collect()
        encoder = FeatureEncoder.fit(df, roles)
        sc.setJobGroup(job_groups[1], "encoding")
        encoded_df = encoder.encode(df)
        assert len(re.findall(r"\wJoin ", plan_of(encoded_df))) <= 2
        encoded_df.collect()
        sc.setJobGroup("", "")
        return [
            len(sc.statusTracker().getJobIdsForGroup(group)) for group in job_groups
        ]

    (narrow_fit, narrow_encode), (wide_fit, wide_encode) = count_jobs(3), count_jobs(
        229
    )
    assert wide_encode == narrow_encode
    # Above a few thousand labels in total, ranking them requires a fixed number of extra jobs.
    assert wide_fit == pytest.approx(narrow_fit, abs=2 if n_labels == 5 else 8)
