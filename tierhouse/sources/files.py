"""Path and marker file utilities for Hadoop-compatible file systems."""

import re
import uuid
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Characters that Spark percent-encodes in partition folder names.
_UNSAFE_IN_FOLDER = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def escape_path_component(value: str) -> str:
    """Percent-encode a string for use as a single path component."""
    return _UNSAFE_IN_FOLDER.sub(lambda match: f"%{ord(match.group()):02X}", value)


def get_partition_path(table_path: str, column: str, value: str) -> str:
    """Return the Hive-style ``column=value`` path of a partition."""
    return f"{table_path}/{column}={escape_path_component(value)}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified path, since the catalog resolves relative paths differently."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent folders if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    (fs, src_path), (_, dst_path) = _get_fs_and_path(spark, folder), _get_fs_and_path(
        spark, target
    )
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"Cannot move {folder} to {target}")


def aside(folder: str, purpose: str) -> str:
    """Return a unique path in a hidden sibling of ``folder``, on the same file system."""
    parent, _, name = folder.rstrip("/").rpartition("/")
    return f"{parent or '.'}/_{purpose}/{name}-{uuid.uuid4().hex}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_modification_time(spark: SparkSession, path: str) -> datetime:
    """Return a file's last modification time in UTC."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    millis = fs.getFileStatus(hadoop_path).getModificationTime()
    return datetime.fromtimestamp(millis / 1000, UTC)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
