"""Commit markers, manifests and versioned directories on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    # Fetch the paths from the JVM as a single string, because one Py4J call per path is slow.
    jvm = spark._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(hadoop_path))
    return jvm.scala.Predef.genericWrapArray(paths).mkString("\n").splitlines()


def validate_overwrite_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` after checking that overwriting it would only delete previous Spark output."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    names = (entry.rpartition("/")[2] for entry in matching(spark, f"{path}/*"))
    if fs.isFile(hadoop_path) or any(
        not name.startswith(("part-", "_", ".")) for name in names
    ):
        raise FileExistsError(
            f"{path} holds files that no job wrote, so it is not replaced"
        )
    return path


def copy_into(spark: SparkSession, source: str, folder: str) -> None:
    """Copy a small file or directory into ``folder``, preserving its name."""
    target = _get_fs_and_path(spark, f"{folder}/{source.rpartition('/')[2]}")
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    delete_source = False
    copy(
        *_get_fs_and_path(spark, source),
        *target,
        delete_source,
        spark._jsc.hadoopConfiguration(),
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


@dataclass(frozen=True)
class CommitMarker:
    """A small file that marks a step as complete and stores metadata about it."""

    spark: SparkSession
    path: str

    def get(self) -> str:
        """Return the stored value, or an empty string if the marker is not set."""
        return read_text(self.spark, self.path) if exists(self.spark, self.path) else ""

    def set(self, value: str) -> None:
        write_text(self.spark, self.path, value)

    def clear(self) -> None:
        self.set("")


@dataclass(frozen=True)
class FolderSeries:
    """Numbered version directories that become visible on commit. Supports one writer at a time.

    The commit marker is written last, so readers never see a partial write. On retry, an interrupted
    write is redone and a committed write is skipped.
    """

    spark: SparkSession
    root: str

    def path(self, version: int) -> str:
        return f"{self.root}/{version:08d}"

    def numbers(self) -> list[int]:
        markers = matching(self.spark, f"{self.root}/[0-9]*/{_COMPLETE}")
        return sorted(int(marker.split("/")[-2]) for marker in markers)

    def is_whole(self, version: int) -> bool:
        return exists(self.spark, f"{self.path(version)}/{_COMPLETE}")

    def latest(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        versions = self.numbers()
        return self.path(versions[-1]) if versions else None

    def commit(
        self,
        write_fn: Callable[[str], object],
        version: int | None = None,
        at_once: bool = False,
    ) -> int:
        """Write ``version`` (by default the next one) using ``write_fn``, unless it is already committed.

        Use ``at_once`` for readers that do not check the commit marker: the data and marker are written to a
        hidden staging directory, which is then published with a single rename.
        """
        if version is None:
            version = max(self.numbers(), default=0) + 1
        if not self.is_whole(version):
            output_dir = (
                f"{self.root}/_unfinished/{uuid.uuid4().hex}"
                if at_once
                else self.path(version)
            )
            write_fn(output_dir)
            write_text(self.spark, f"{output_dir}/{_COMPLETE}", "")
            if at_once:
                _rename(self.spark, output_dir, self.path(version))
        return version


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Cannot rename {source} to {target}")
