"""Read lines of text from plain files or from a Parquet archive of text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from broadsheet.functions.sql import is_in
from broadsheet.sources.files import root_depth
from broadsheet.sources.tables import is_parquet, repartition_for_parallelism

# Unique key of a line, independent of input splits and of which other files are read.
LINE_KEY = ("file_name", "line_id")


class TextFiles:
    """Reader for the files under a path, listed once. Used by every text format in this package.

    A path ending in ``.parquet`` is an archive: a table with a ``line`` column, its position in
    ``line_id`` or ``line_no``, and ``file_name`` if it contains multiple files. Any other path is
    a text file, a directory or a glob. In that case ``file_name`` is relative to the last directory
    without a wildcard, so files with the same name in different directories do not collide.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._archived = is_parquet(path)
        if self._archived:
            archive = spark.read.parquet(path)
            id_column = "line_id" if "line_id" in archive.columns else "line_no"
            self._name = (
                "file_name" if "file_name" in archive.columns else "'' AS file_name"
            )
            self._scan = archive.selectExpr(
                f"{id_column} AS line_id", self._name, "line"
            )
        else:
            root_pattern = (
                f"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{root_depth(spark, path)}}}/"
            )
            self._name = f"regexp_replace(_metadata.file_path, '{root_pattern}', '') AS file_name"
            self._scan = spark.read.text(path).selectExpr(
                self._name, "_metadata.file_block_start AS split", "value AS line"
            )

    def lines(
        self, file_names: Sequence[str] | None = None, numbered: bool = True
    ) -> DataFrame:
        """Return ``file_name`` and ``line`` rows, optionally filtered to ``file_names``.

        If ``numbered``, the first column is ``line_id``. Archives supply their own. For plain files
        it is the 1-based line number, which requires an extra scan to count the lines per split.
        """
        lines = self._only(file_names)
        if self._archived:
            lines = repartition_for_parallelism(lines, "line_id")
        elif numbered:
            lines = _add_line_ids(lines)
        return lines.select(*["line_id"] * numbered, "file_name", "line")

    def names(self) -> DataFrame:
        """Return the distinct ``file_name`` values without reading any text."""
        if self._archived:
            return self._scan.select("file_name").distinct()
        files = self.spark.read.format("binaryFile").load(self.path)
        return files.selectExpr(self._name).distinct()

    def first_lines(self, file_names: Sequence[str] | None = None) -> DataFrame:
        """Return the first non-empty ``line`` for each ``file_name`` that has one."""
        sort_key = (
            "line_id"
            if self._archived
            else "struct(split, monotonically_increasing_id())"
        )
        return (
            self._only(file_names)
            .filter("line != ''")
            .selectExpr("file_name", "line", f"{sort_key} AS place")
            .groupBy("file_name")
            .agg(expr("min_by(line, place) AS line"))
        )

    def _only(self, file_names: Sequence[str] | None) -> DataFrame:
        if file_names is None:
            return self._scan
        return self._scan.filter(is_in("file_name", file_names))


def _add_line_ids(lines: DataFrame) -> DataFrame:
    """Add ``line_id``. The broadcast offsets have one entry per split, like Spark's scan plan."""
    indexed = lines.selectExpr("*", "monotonically_increasing_id() AS row")
    running_total = "sum(n_lines) OVER (PARTITION BY file_name ORDER BY split)"
    offsets = (
        indexed.groupBy("file_name", "split")
        .agg(expr("count(*) AS n_lines"), expr("max(row) AS last_row"))
        .selectExpr("file_name", "split", f"{running_total} - last_row AS shift")
    )
    joined = indexed.join(broadcast(offsets), ["file_name", "split"])
    return joined.selectExpr("*", "row + shift AS line_id")
