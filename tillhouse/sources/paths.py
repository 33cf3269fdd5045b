"""Path utilities for Hadoop-compatible file systems: HDFS, object stores and local disk."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop path with the file operations that Spark's readers and writers don't provide."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self._location = self._path.toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark's readers treat paths as globs."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._location)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def is_partitioned(self) -> bool:
        """Return whether this folder contains Hive-style ``column=value`` partitions."""
        partition_glob = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{self.pattern}/[!._]*=*"
        )
        return any(
            entry.isDirectory()
            for entry in self._files.globStatus(partition_glob) or []
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Overwrite this file atomically, so readers never see a partial write."""
        fs = self._files
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        if self._location.startswith("file:"):
            # Skip the checksum sidecar file, which can't be replaced atomically with the data.
            fs = fs.getRawFileSystem()
        # Object stores can't rename, but an upload only becomes visible once it completes.
        is_object_store = fs.hasPathCapability(
            self._path, "fs.capability.outputstream.abortable"
        )
        write_path = (
            self._path if is_object_store else self._path.suffix(f".{uuid4().hex}")
        )
        stream = fs.create(write_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not (is_object_store or fs.rename(write_path, self._path)):
            # HDFS requires the OVERWRITE option to rename onto an existing file.
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            context.rename(write_path, self._path, options)


class TemporaryFolder(SharedPath):
    """A new, uniquely named folder that is deleted on application exit or by `remove`.

    These are the only paths that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def quoted(identifier: str) -> str:
    """Quote a name or path as a Spark SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"
