from math import inf, nan

import pytest

from broadsheet.operators.cleaning import (
    cast_doubles,
    clean,
    drop_columns,
    fill_missing,
    select_by_type,
)
from broadsheet.roles import ColumnRoles
from tests.support import rows


def test_drop_and_select_preserve_column_order(frame):
    df = frame([], "b double, a int, s string, n bigint, target int")
    assert drop_columns(df, {"s", "unknown"}).columns == ["b", "a", "n", "target"]
    assert select_by_type(df, ["int", "double"], exclude=["target"]).columns == [
        "b",
        "a",
    ]


def test_cast_doubles_replaces_columns_in_place(frame):
    df = frame(
        [(1, "k", "NA", nan), (2, "k", "-9", 0.5)],
        "`a.b` int, s string, t string, d double",
    )
    result = cast_doubles(df, ["d", "t", "a.b"])
    assert result.dtypes == [
        ("a.b", "double"),
        ("s", "string"),
        ("t", "double"),
        ("d", "double"),
    ]
    assert rows(result) == [(1, "k", None, None), (2, "k", -9, 0.5)]
    with pytest.raises(ValueError, match="missing"):
        cast_doubles(df, ["missing"])


def test_fill_missing_preserves_types_and_skips_string_columns(frame):
    df = frame(
        [(None, nan, inf, None), (3, None, 0.5, "")],
        "i int, d double, f float, s string",
    )
    assert fill_missing(df).dtypes == df.dtypes
    assert rows(fill_missing(df)) == [(0, 0, 0, None), (3, 0, 0.5, "")]
    assert rows(fill_missing(df, -1))[0] == (-1, -1, -1, None)


def test_clean_applies_roles_and_ignores_missing_columns(frame):
    roles = ColumnRoles(
        drop=["junk", "absent"], number=["amount"], date=["day"], target="y"
    )
    df = frame(
        [("x", "NA", "12MAR12:00:00:00", None, None), ("x", "-99999", "", " a ", "1")],
        "junk string, amount string, day string, note string, y string",
    )
    assert rows(clean(df, roles)) == [(-99999, 0, " a ", 1), (0, 1346, None, 0)]


def test_roles_exclude_ids_and_target_from_features(frame):
    data = [
        ("id", "number"),
        ("target", "category"),
        ("code", "category"),
        ("count", "other"),
    ]
    roles = ColumnRoles.from_table(
        frame(data, "column_name string, column_role string"), ids=["id"]
    )
    dtypes = {
        "id": "int",
        "code": "int",
        "count": "int",
        "large": "bigint",
        "target": "int",
    }
    assert roles.numeric(dtypes) == ["count"]
    assert roles.categories(dtypes) == ["code"]
