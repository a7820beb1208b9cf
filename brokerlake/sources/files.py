"""Path and small-file utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and no trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the absolute paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the base name of the glob match that sorts last, or None if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file is replaced or files are added under the folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{hadoop_path.getName()}: {summary.getFileCount()} files, {summary.getLength()} bytes, at {mtime}"


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder, failing if the destination already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    destination = _get_fs_and_path(spark, new_path)[1]
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(hadoop_path, destination):
        raise OSError(f"{path} cannot be moved to {new_path}.")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only pass a path that the caller generated and wrote in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
        raise OSError(f"{path} cannot be removed.")


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the full contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by renaming a temporary file. Never overwrites an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
