"""Compare queries with their SQL equivalents on the supplied, edge-case and empty tables."""

import pytest

from broadsheet.queries import (
    cleaning,
    cleaning_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    files,
    files_sql,
    incremental,
    incremental_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
    vocabulary,
    vocabulary_sql,
)
from tests.compare import assert_same_rows, run_sql

MODULES = {
    cleaning: cleaning_sql,
    evaluation: evaluation_sql,
    features: features_sql,
    files: files_sql,
    incremental: incremental_sql,
    profiling: profiling_sql,
    streams: streams_sql,
    vocabulary: vocabulary_sql,
}
SQL_BY_QUERY = {
    query: getattr(sql_module, name.upper())
    for module, sql_module in MODULES.items()
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("tables", ["supplied_tables", "awkward", "empty_tables"])
def test_query_matches_reference_sql(query, tables, result, request):
    assert_same_rows(
        result, run_sql(SQL_BY_QUERY[query], request.getfixturevalue(tables))
    )
