"""Distribute this package to the executors for tasks that run its Python code."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from broadsheet.sources.files import generate_unique_name, write_bytes
from broadsheet.sources.workspace import new_scratch_path

_contexts_with_package = weakref.WeakSet()
_distribution_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    with _distribution_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        package_dir = Path(__file__).resolve().parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = f"{new_scratch_path(spark, 'code')}/{generate_unique_name(package_dir.name)}.zip"
        write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _contexts_with_package.add(spark.sparkContext)
