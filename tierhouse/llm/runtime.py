"""Cluster support for corpus jobs: code distribution to executors and shared scratch storage."""

import tempfile
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tierhouse.session import new_scratch_path

Materializer = Callable[[DataFrame, str], DataFrame]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_archives = weakref.WeakKeyDictionary()


def configure_workers(spark: SparkSession) -> None:
    """Distribute this package to Python workers and limit their Arrow batch size.

    Spark's default batch size suits narrow rows; a size set explicitly on the session is kept. If
    the package was loaded from an archive, it has already been distributed with ``--py-files``.
    """
    if spark.conf.get(_ARROW_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_MAX_BATCH_BYTES_KEY, "8m")
    sc = spark.sparkContext
    if sc in _archives or not _PACKAGE_DIR.is_dir():
        return
    _archives[sc] = temp_dir = tempfile.TemporaryDirectory(prefix="tierhouse-code-")
    archive_path = Path(temp_dir.name, f"{_PACKAGE_DIR.name}.zip")
    with zipfile.ZipFile(archive_path, "w") as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    sc.addPyFile(str(archive_path))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows that a result will read under ``spark.checkpoint.dir``, and read them back."""
    return _materialize(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``stored`` for materializing temporary tables.

    The tables are written to a new scratch directory, which is deleted when the context exits.
    """
    scratch_dir = new_scratch_path(spark, purpose)
    try:
        yield lambda df, name: _materialize(df, f"{scratch_dir}/{name}")
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    The output survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
