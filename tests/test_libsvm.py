"""Tests for reading, writing and validating LIBSVM files. The malformed lines are synthetic."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.linalg import Vectors

from broadsheet.operators.vectors import to_finite_vectors
from broadsheet.plans.ingest import validate_libsvm
from broadsheet.sources.libsvm import (
    LineValidationRules,
    parse_libsvm,
    read_libsvm,
    write_libsvm,
)
from tests.support import rows, write_files


def test_assigns_first_matching_status_to_each_line(frame):
    lines_by_status = {
        "skipped": [None, "", "  ", " # 1 1:1"],
        "bad_label": ["2 1:x", "1:1", "1\t2:1"],
        "bad_pair": ["1 2:1 1:x", "1 1234567:1", "1 1:1e999", "1 1:", "1 5"],
        "bad_order": ["1 0:1", "1 2:1 2:1", "1 3:1 1:2"],
        "ok": ["0", " 1E0   1:.5 3:1 "],
    }
    cases = [
        (line, status) for status, lines in lines_by_status.items() for line in lines
    ]
    parsed_df = parse_libsvm(
        frame(cases, "line string, expected string"), LineValidationRules((0, 1), 6)
    )
    assert rows(parsed_df.filter("NOT status <=> expected")) == []


def test_vector_width_defaults_to_max_feature_index(spark, tmp_path, caplog):
    path = write_files(tmp_path, {"a": ["1 1:0.5 3:0", "0 2:2", "0", "1 9:x"]})
    examples = (
        read_libsvm(spark, path, "outcome", "vector").orderBy("line_id").collect()
    )
    assert [(row.outcome, list(row.vector.toArray())) for row in examples] == [
        (1, [0.5, 0, 0]),
        (0, [0, 2, 0]),
        (0, [0, 0, 0]),
    ]
    assert "1 malformed lines" in caplog.text
    assert read_libsvm(spark, path, width=7).first().features.size == 7
    with pytest.raises(ValueError, match="index 3"):
        read_libsvm(spark, path, width=2)


def test_accepts_any_label_and_32_bit_index_by_default(spark, tmp_path):
    lines = [
        "-1 12345678:2",
        "+2.5 2147483647:1",
        "1 2147483648:1",
        "1 1:1 9999999999:1",
    ]
    examples = rows(read_libsvm(spark, write_files(tmp_path, {"a": lines})))
    assert examples == [
        ("a", 1, -1, Vectors.sparse(2**31 - 1, {12345677: 2})),
        ("a", 2, 2.5, Vectors.sparse(2**31 - 1, {2**31 - 2: 1})),
    ]


def test_width_inference_ignores_malformed_lines(spark, tmp_path):
    lines = [f"1 {1000 + i}:x" for i in range(50)] + ["1 2:1", "0 7:1 ", "1"]
    assert (
        read_libsvm(spark, write_files(tmp_path, {"a": lines})).first().features.size
        == 7
    )


def test_values_round_trip_exactly_with_both_readers(spark, frame, tmp_path):
    values = [1 / 3, 0.0, -5e-324, 1.7976931348623157e308]
    examples_df = to_finite_vectors(
        frame([(-7, values)], "y int, raw array<double>"), "raw"
    )
    path = str(tmp_path / "out")
    assert write_libsvm(examples_df, path, label_column="y") is examples_df
    for loaded_df in (read_libsvm(spark, path), spark.read.load(path, "libsvm")):
        assert rows(loaded_df.select("label", "features")) == [
            (-7, Vectors.dense(values))
        ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_libsvm(examples_df, path, label_column="y")


def test_only_malformed_lines_are_quarantined(spark, tmp_path):
    path = write_files(
        tmp_path / "in", {"a": ["1 4:1", "# note", " 1 2:1 1:1"], "b": ["0"]}
    )
    report_df = validate_libsvm(spark, path, str(tmp_path / "bad"))
    assert rows(report_df.drop("first_line_id")) == [
        ("a", "bad_order", 1, None),
        ("a", "ok", 1, 4),
        ("a", "skipped", 1, None),
        ("b", "ok", 1, None),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "bad")).drop("line_id")
    assert rows(quarantined_df) == [("a", "bad_order", " 1 2:1 1:1")]
