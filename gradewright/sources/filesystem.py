"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"

# Names found in Spark output folders: part files, marker files, staging and temporary folders, and checksums.
_OUTPUT_NAME = re.compile(
    rf"\.?(part-\d.*|spark-staging-.*|_SUCCESS|{_COMPLETE}|_temporary)(\.crc)?"
)
_PARTITION_NAME = re.compile(r"\w+=.*")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, including the scheme and host that Spark would use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than previous Spark output.

    This prevents a mistyped path from overwriting unrelated files.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    folders = (
        [fs.makeQualified(hadoop_path).toString()] if fs.exists(hadoop_path) else []
    )
    while folders:
        fs, hadoop_path = _get_fs_and_path(spark, folder := folders.pop())
        if not fs.isDirectory(hadoop_path):
            raise FileExistsError(
                f"{folder} is a file, and not part of an earlier output"
            )
        # Fetch the listing from the JVM as a single "{path,path}" string to avoid a Py4J call per entry.
        paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(hadoop_path)
        )
        listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        for name in re.split(f"(?:^|,){re.escape(folder.rstrip('/'))}/", listing[1:-1]):
            if _PARTITION_NAME.fullmatch(name):
                folders.append(f"{folder}/{name}")
            elif name and not _OUTPUT_NAME.fullmatch(name):
                raise FileExistsError(
                    f"{folder} holds {name}, which is not part of an earlier output"
                )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or the recursive size of a folder, or 0 if the path does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a marker file indicating that the folder has been fully written."""
    write_text(spark, f"{folder}/{_COMPLETE}", "")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_COMPLETE}")


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the immediate subfolders that are marked complete."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/*/{_COMPLETE}")
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or ()
    ]


class ManagedFolder:
    """A folder created and owned by this object, and therefore safe to delete. No other path is ever deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(f"{path} exists already")
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


class TemporaryFolder(ManagedFolder):
    """A uniquely named folder that is deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._system.deleteOnExit(self._location)
