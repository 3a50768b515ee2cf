"""A resumable version of the CSV-to-LIBSVM job."""

from collections.abc import Iterator, Sequence
from itertools import batched, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from broadsheet.operators.encoding import FeatureEncoder
from broadsheet.roles import ColumnRoles
from broadsheet.sources.csv import CsvExtract
from broadsheet.sources.files import generate_unique_name
from broadsheet.sources.journal import Journal
from broadsheet.sources.libsvm import parse_libsvm, write_libsvm
from broadsheet.sources.tables import create_literal_table
from broadsheet.sources.vocabulary import read_vocabulary
from broadsheet.sources.workspace import materialize

FILES_PER_BATCH = 2_000

_FINISHED_FILES_SCHEMA = "file_name string, finished_in_run int"

# Prevents partition discovery from parsing a file name such as 007 as a number.
_SOURCE_PREFIX = "file-"


def _iter_sorted_file_names(files: DataFrame, page_size: int) -> Iterator[str]:
    """Yield file names in code point order, fetching one page at a time."""
    page = files.orderBy("file_name").head(page_size)
    while page:
        yield from (row.file_name for row in page)
        if len(page) < page_size:
            return
        remaining = files.filter(col("file_name") > page[-1].file_name)
        page = remaining.orderBy("file_name").head(page_size)


class ResumablePreprocess:
    """Encodes the files of an extract in batches, ordered by file name.

    Each batch writes ``examples/batch=<id>/source=file-<name>/`` and a file manifest, and is
    committed only once recorded in the journal. Partial output from interrupted runs is never read.
    The first run infers the schema from all files and saves the encoder, so later runs use the
    same feature layout without rescanning finished files.
    """

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark = spark
        self.journal = Journal(spark, output_path)

    def run(
        self,
        input_path: str,
        vocabulary_path: str,
        roles: ColumnRoles,
        header: str | None = None,
        max_files: int | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> int:
        """Encode pending files, up to ``max_files`` if set, and return the number processed."""
        self.journal.claim(input_path)
        run_number = self.journal.state.get("runs", 0) + 1
        known_header = self.journal.state.get("header", header)
        extract = CsvExtract(
            self.spark, input_path, known_header, checked=run_number > 1
        )
        encoder = (
            self._fix_layout(extract, vocabulary_path, roles)
            if run_number == 1
            else None
        )
        pending = materialize(
            extract.files.names().join(self.finished(), "file_name", "left_anti")
        )
        files_to_process = islice(
            _iter_sorted_file_names(pending, files_per_batch), max_files
        )
        n_processed = 0
        for file_names in batched(files_to_process, files_per_batch):
            # The first run has already validated every header. Later runs may find new files.
            if run_number > 1:
                extract.check_headers(
                    extract.files.first_lines(file_names), may_lack=bool(header)
                )
            encoder = encoder or self._saved_encoder()
            self._write_batch(extract, file_names, encoder, run_number)
            n_processed += len(file_names)
        return n_processed

    def finished(self) -> DataFrame:
        """Return one row per finished ``file_name``, with its run number in ``finished_in_run``."""
        manifest_paths = [
            self.journal.path(f"finished/{batch_id}") for batch_id in self._batches()
        ]
        if not manifest_paths:
            return create_literal_table(self.spark, [], _FINISHED_FILES_SCHEMA)
        return self.spark.read.schema(_FINISHED_FILES_SCHEMA).parquet(*manifest_paths)

    def examples_path(self) -> str:
        """Return a glob that matches only the LIBSVM directories of committed batches."""
        return self.journal.path(
            f"examples/batch={{{','.join(self._batches())}}}/source=*"
        )

    def summary(self) -> DataFrame:
        """Compute summary statistics for each finished file from its LIBSVM output."""
        parsed = parse_libsvm(self._written_lines())
        nonzero_indexes_sql = "filter(indexes, (index, i) -> values[i] != 0)"
        file_stats = (
            parsed.selectExpr("file_name", "label", f"{nonzero_indexes_sql} AS used")
            .groupBy("file_name")
            .agg(
                expr("count(*) AS n_examples"),
                expr("count_if(label = 1) AS n_positive"),
                expr("sum(size(used)) AS n_cells"),
                expr(
                    "sum(aggregate(used, 0L, (total, index) -> total + index - 1)) AS slot_sum"
                ),
            )
        )
        return self.finished().join(file_stats, "file_name", "left").fillna(0)

    def _batches(self) -> list[str]:
        return self.journal.state.get("batches", [])

    def _fix_layout(
        self, extract: CsvExtract, vocabulary_path: str, roles: ColumnRoles
    ) -> FeatureEncoder:
        vocabulary = read_vocabulary(self.spark, vocabulary_path)
        encoder = FeatureEncoder.from_vocabulary(vocabulary, roles, extract.types)
        encoder_dir = generate_unique_name("encoder")
        encoder.save(self.journal.path(encoder_dir))
        self.journal.record(
            runs=1, header=extract.header, encoder=encoder_dir, batches=[]
        )
        return encoder

    def _saved_encoder(self) -> FeatureEncoder:
        return FeatureEncoder.load(
            self.journal.path(self.journal.state["encoder"]), self.spark
        )

    def _write_batch(
        self,
        extract: CsvExtract,
        file_names: Sequence[str],
        encoder: FeatureEncoder,
        run_number: int,
    ) -> None:
        batch_id = generate_unique_name(f"run{run_number}")
        examples = encoder.encode(
            extract.records(file_names), keep=["file_name"]
        ).selectExpr(
            "label", "features", f"concat('{_SOURCE_PREFIX}', file_name) AS source"
        )
        write_libsvm(
            examples,
            self.journal.path(f"examples/batch={batch_id}"),
            partition_by="source",
        )
        rows = (
            {"file_name": name, "finished_in_run": run_number} for name in file_names
        )
        manifest = create_literal_table(self.spark, rows, _FINISHED_FILES_SCHEMA)
        manifest.write.parquet(self.journal.path(f"finished/{batch_id}"))
        self.journal.record(runs=run_number, batches=[*self._batches(), batch_id])

    def _written_lines(self) -> DataFrame:
        batch_paths = [
            self.journal.path(f"examples/batch={batch_id}")
            for batch_id in self._batches()
        ]
        if batch_paths:
            lines = self.spark.read.option(
                "basePath", self.journal.path("examples")
            ).text(batch_paths)
            if "source" in lines.columns:
                file_name_sql = f"substr(source, {len(_SOURCE_PREFIX) + 1})"
                return lines.selectExpr(
                    f"{file_name_sql} AS file_name", "value AS line"
                )
        return create_literal_table(self.spark, [], "file_name string, line string")
