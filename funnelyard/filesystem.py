"""File operations missing from the DataFrame API, for any Hadoop file system the session can access."""

from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

from funnelyard.errors import FunnelyardError

# Writer option that forces Spark to write the _SUCCESS marker even if the cluster config disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using the same default scheme, host and working directory as Spark I/O."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return the result of `qualify_path` as a URI, with special characters escaped."""
    return _resolve_hadoop_path(spark, qualify_path(spark, path))[1].toUri().toString()


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory that is deleted when the Spark application exits. Raise if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if fs.exists(hadoop_path):
        raise FunnelyardError(f"{directory} already exists")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory within the same file system."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise FunnelyardError(f"could not move {source} to {target}")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, overwriting the target if it exists. The source may be on a different file system."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.isDirectory(target_path):
        raise FunnelyardError(
            f"{target} is a folder, so it cannot be written as one file"
        )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_resolve_hadoop_path(spark, source), fs, target_path, False, hadoop_conf
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as file:
        file.write(bytearray(text, "utf-8"))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode("utf-8")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def glob_recursive(spark: SparkSession, directory: str, name_pattern: str) -> list[str]:
    """Recursively find the paths under a directory whose names match a glob pattern."""
    fs, children_glob = _resolve_hadoop_path(spark, f"{directory}/*")
    if not fs.globStatus(children_glob):
        return []
    return glob_paths(spark, f"{directory}/{name_pattern}") + glob_recursive(
        spark, f"{directory}/*", name_pattern
    )


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """The names of a folder's entries, from one listing; none if it does not exist."""
    return [path.rpartition("/")[2] for path in glob_paths(spark, f"{directory}/*")]


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory has a _SUCCESS marker, meaning Spark finished writing it."""
    fs, marker_path = _resolve_hadoop_path(spark, f"{directory}/_SUCCESS")
    return fs.exists(marker_path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for a path string, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
