"""The malformed CSV lines in this module are synthetic test data."""

import random

import pytest
from broadsheet.sources.lines import TextFiles
from tests.support import rows, settings, write_files


def reference_split_line(line):
    """Parse a CSV line character by character, returning its fields or None if malformed."""
    fields, rest = [], line + ","
    while rest:
        if not rest.startswith('"'):
            field, _, rest = rest.partition(",")
        else:
            field, rest = "", rest[1:]
            while rest and (rest[0] != '"' or rest.startswith('""')):
                field = field + rest[0]
                rest = rest[2 if rest[0] == '"' else 1 :]
            if not rest.startswith('",'):
                return None
            rest = rest[2:]
        fields.append(field)
    return fields


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    lines = [f"{number:05d}" for number in range(2000)]
    path = write_files(tmp_path, {"a b.txt": lines, "c.txt": ["other"]})
    first_file, _ = (name for (name,) in rows(TextFiles(spark, path).names()))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1700"}):
        numbered_lines = TextFiles(spark, path).lines([first_file]).drop("file_name")
        assert rows(numbered_lines) == list(enumerate(lines, 1))


def test_file_names_are_relative_to_input_root(spark, tmp_path):
    for day in ("day1", "day2"):
        write_files(tmp_path / day, {"part.csv": ["x"]})
    for path, names in {
        "day1/part.csv": ["part.csv"],
        "day1/": ["part.csv"],
        "day*/part.csv": ["day1/part.csv", "day2/part.csv"],
        "{day1,day2}": ["day1/part.csv", "day2/part.csv"],
    }.items():
        files = TextFiles(spark, f"file://{tmp_path}/{path}")
        assert (
            rows(files.names())
            == rows(files.lines().select("file_name"))
            == list(zip(names))
        )
