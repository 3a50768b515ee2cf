"""Test jobs end to end on CSV files containing synthetic lead records."""

import json

import pytest

from broadsheet import cli
from broadsheet.operators.indexing import UnseenLabelError
from broadsheet.plans.preprocess import preprocess
from broadsheet.plans.resume import ResumablePreprocess
from broadsheet.roles import ColumnRoles
from tests.support import rows, write_files, read_output_lines

HEADER = "id,colour,count,amount,junk,target"
ROLES = ColumnRoles(drop=["junk"], number=["amount"], category=["colour"], ids=["id"])
FILES = {
    "1.csv": [HEADER, "1,red,3,4,x,1", "1,red,3,4,x,1"],
    "2.csv": [HEADER],
    "3.csv": [HEADER, "2,,0,NA,x,NA"],
    "4.csv": [HEADER, "3,blue,,-2,x,0", '4,"broken'],
}
EXPECTED_EXAMPLES = [
    "0.0 1:1.0 5:-1.0",
    "0.0 3:1.0",
    "1.0 2:1.0 4:0.6 5:0.8",
    "1.0 2:1.0 4:0.6 5:0.8",
]


def drop_zero_features(lines):
    return sorted(
        " ".join(t for t in line.split() if not t.endswith(":0.0")) for line in lines
    )


@pytest.fixture
def inputs(tmp_path):
    vocabulary_path = write_files(
        tmp_path / "vocabulary", {"labels.txt": ['colour, "blue,red,"']}
    )
    return write_files(tmp_path / "csv", FILES), vocabulary_path


def read_output_examples(spark, job):
    return drop_zero_features(
        line for (line,) in rows(spark.read.text(job.examples_path()))
    )


def test_preprocess_writes_one_line_per_record(spark, inputs, tmp_path):
    preprocess(spark, *inputs, f"{tmp_path}/out", ROLES)
    assert drop_zero_features(read_output_lines(tmp_path / "out")) == EXPECTED_EXAMPLES


def test_preprocess_raises_on_unseen_label(spark, inputs, tmp_path):
    write_files(tmp_path / "csv", {"5.csv": [HEADER, "5,Red,1,1,x,1"]})
    with pytest.raises(
        UnseenLabelError, match=r"^Unseen label: Red \(column colour\)$"
    ):
        preprocess(spark, *inputs, f"{tmp_path}/out", ROLES)
    assert not [*tmp_path.glob("out/part-*"), *tmp_path.glob("out/_SUCCESS")]


def test_each_file_is_processed_once_across_restarts(spark, inputs, tmp_path):
    output = tmp_path / "out"
    assert ResumablePreprocess(spark, str(output)).run(*inputs, ROLES, max_files=2) == 2
    # Completed files are skipped, so this unseen label cannot fail the next run.
    write_files(tmp_path / "csv", {"1.csv": [HEADER, "1,unseen,3,4,x,1"]})
    assert (
        ResumablePreprocess(spark, str(output)).run(*inputs, ROLES, files_per_batch=1)
        == 2
    )

    paths_before = set(output.rglob("*"))
    job = ResumablePreprocess(spark, str(output))
    assert job.run(*inputs, ROLES) == 0
    assert set(output.rglob("*")) == paths_before
    assert read_output_examples(spark, job) == EXPECTED_EXAMPLES
    assert rows(job.summary()) == [
        ("1.csv", 1, 2, 2, 6, 16),
        ("2.csv", 1, 0, 0, 0, 0),
        ("3.csv", 2, 1, 0, 1, 2),
        ("4.csv", 2, 1, 0, 2, 4),
    ]


def test_new_file_with_same_basename_is_validated_and_encoded(spark, inputs, tmp_path):
    def run_job():
        job = ResumablePreprocess(spark, f"{tmp_path}/out")
        return job.run(f"{tmp_path}/day*/part-0.csv", inputs[1], ROLES), job

    write_files(tmp_path / "day1", {"part-0.csv": FILES["1.csv"]})
    assert run_job()[0] == 1
    write_files(tmp_path / "day2", {"part-0.csv": FILES["3.csv"] + FILES["4.csv"]})
    n_encoded, job = run_job()
    assert n_encoded == 1
    assert read_output_examples(spark, job) == EXPECTED_EXAMPLES
    summary = job.summary().select("file_name", "n_examples")
    assert rows(summary) == [("day1/part-0.csv", 2), ("day2/part-0.csv", 2)]
    write_files(
        tmp_path / "day3", {"part-0.csv": ["colour,id,count,amount,junk,target"]}
    )
    with pytest.raises(ValueError, match="day3/part-0.csv"):
        run_job()


def test_uncommitted_output_is_ignored_after_crash(
    spark, inputs, tmp_path, monkeypatch
):
    failing_job = ResumablePreprocess(spark, f"{tmp_path}/out")
    assert failing_job.run(*inputs, ROLES, max_files=0) == 0

    def simulate_crash(**_):
        raise KeyboardInterrupt

    monkeypatch.setattr(failing_job.journal, "record", simulate_crash)
    with pytest.raises(KeyboardInterrupt):
        failing_job.run(*inputs, ROLES)
    assert read_output_lines(tmp_path / "out" / "examples")

    job = ResumablePreprocess(spark, f"{tmp_path}/out")
    assert job.run(*inputs, ROLES) == len(FILES)
    assert read_output_examples(spark, job) == EXPECTED_EXAMPLES


def test_cli_jobs_chain_through_output_files(spark, inputs, tmp_path, capsys):
    roles = ["column_name,column_role", "junk,drop", "amount,number", "colour,category"]
    options = [
        "--roles",
        write_files(tmp_path / "roles", {"roles.csv": roles}),
        "--ids",
        "id",
    ]

    def run_cli(job, input_path, output_name, *extra_args):
        cli.main([job, input_path, f"{tmp_path}/{output_name}", *extra_args])
        return json.loads(capsys.readouterr().out)

    assert run_cli("profile", inputs[0], "profile", *options) == {
        "categorical": 3,
        "unary": 1,
    }
    assert run_cli("vocabulary", inputs[0], "labels", *options) == {"n_columns": 1}
    options += ["--vocabulary", f"{tmp_path}/labels", "--resumable"]
    preprocess_result = run_cli("preprocess", inputs[0], "svm", *options)
    train_result = run_cli(
        "train", preprocess_result["examples"], "model", "--perceptron"
    )
    assert train_result["n_train"] + train_result["n_test"] == len(EXPECTED_EXAMPLES)


def test_inferred_roles_are_usable_without_edits(spark, tmp_path):
    records = [
        f"x,{i % 3}a,{i or 'NA'},{i}MAR12:00:00:00,note {i},{i % 2}" for i in range(20)
    ]
    path = write_files(
        tmp_path / "csv", {"a.csv": ["same,code,amount,day,note,target", *records]}
    )
    cli.main(["roles", path, f"{tmp_path}/roles"])
    assert rows(spark.read.csv(f"{tmp_path}/roles", header=True)) == [
        ("amount", "number"),
        ("code", "category"),
        ("day", "date"),
        ("same", "drop"),
    ]
    cli.main(["vocabulary", path, f"{tmp_path}/labels", "--roles", f"{tmp_path}/roles"])
    assert read_output_lines(tmp_path / "labels") == ['code, "2a,0a,1a"']
