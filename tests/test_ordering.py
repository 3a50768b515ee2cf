from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import desc

from broadsheet.operators.ordering import (
    SEGMENT_COLUMNS,
    get_latest_rows,
    rank_within,
    running_totals,
    partition_into_segments,
)
from tests.support import nulls_first, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Skewed data with two thirds of the rows in the null group and the rest in uneven groups."""
    return spark.range(3000).selectExpr(
        "IF(id % 3 = 0, int(log2(id + 1)), NULL) AS g", "id * 7919 % 3001 AS x"
    )


def collect_by_group(df):
    return [list(group) for _, group in groupby(rows(df), key=lambda row: row[0])]


def test_large_group_is_split_across_tasks(skewed):
    sizes = Counter(
        map(
            tuple,
            partition_into_segments(skewed, ["g"], ["x"])
            .select(*SEGMENT_COLUMNS)
            .collect(),
        )
    )
    assert max(sizes.values()) < 600


@pytest.mark.parametrize("few_groups", [False, True])
def test_ranks_are_consecutive_across_partitions(skewed, few_groups):
    expected = [
        (*row, rank)
        for group in collect_by_group(skewed)
        for rank, row in enumerate(group)
    ]
    assert rows(rank_within(skewed, ["g"], ["x"], few_groups)) == expected


def test_running_totals_accumulate_across_partitions(skewed):
    expected = [
        (*row, total, sum(x for _, x in group))
        for group in collect_by_group(skewed)
        for row, total in zip(group[::-1], accumulate(x for _, x in group[::-1]))
    ]
    totals_df = running_totals(skewed, ["g"], [desc("x")], {"total": "x"})
    assert rows(totals_df) == sorted(expected, key=nulls_first)


def test_get_latest_rows_keeps_entire_row_and_treats_null_as_oldest(frame):
    latest_rows = [(1, 5, 2, None), (2, None, None, "")]
    stale_rows = [(1, None, 9, "base"), (1, 5, 1, "tied"), (1, 4, 3, "late")]
    df = frame(
        stale_rows + latest_rows + stale_rows,
        "key int, time int, id int, payload string",
    )
    assert rows(get_latest_rows(df, ["key"], ["time", "id"])) == latest_rows
