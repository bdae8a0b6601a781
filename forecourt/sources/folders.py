"""Folder utilities for any Hadoop-compatible file system, and shared scratch storage."""

import json
import tempfile
from functools import cache
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Use Zstandard's fastest level for all tables and staged data.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_SPARE_SUFFIX = ".spare"
# A truncated file fails either JSON parsing or checksum verification.
_PARTIAL_WRITE_ERRORS = (ValueError, Py4JJavaError)


class Folder:
    """Wrapper around the Hadoop FileSystem API for listing a folder and reading and writing small files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def absolute(self) -> "Folder":
        """Return this folder with an absolute path, which resolves the same in the catalog and any working directory."""
        file_system, path = self._resolve()
        return (
            self
            if path.isAbsolute()
            else Folder(self.spark, file_system.makeQualified(path).toString())
        )

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        # Fetch the listing from the JVM as a single string, since a long-lived table has thousands of entries.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(entry.rpartition("/")[2] for entry in listing.splitlines())

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        suffixes = (
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        )
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())

    def next_number(self, prefix: str) -> int:
        return max(self.numbers(prefix), default=0) + 1

    def read_text(self, name: str) -> str:
        file_system, path = (self / name)._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read a small JSON file, falling back to its backup after a partial write. Return None if it is missing."""
        try:
            return self._parsed(name)
        except _PARTIAL_WRITE_ERRORS:
            return json.loads(self.read_text(name + _SPARE_SUFFIX))

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON file and its backup, ordering the writes so that one copy is always intact."""
        file_names = [name + _SPARE_SUFFIX, name]
        try:
            self._parsed(name)
        except _PARTIAL_WRITE_ERRORS:
            file_names.reverse()
        for file_name in file_names:
            (self / file_name)._write(json.dumps(value).encode())

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Write a new file under a hidden temporary name and rename it, so readers never see a partial write."""
        temp_file = self / f".{uuid4().hex}"
        temp_file._write(content)
        temp_file.move_to(self / name)

    def move_to(self, target: "Folder") -> None:
        """Rename this file or folder to `target`, which must not already exist."""
        (file_system, path), (_, target_path) = self._resolve(), target._resolve()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise FileExistsError(f"{target.path} was written by another job")

    def _parsed(self, name: str) -> Any:
        return json.loads(self.read_text(name)) if (self / name).exists() else None

    def _write(self, content: bytes) -> None:
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class RunScopedFolder(Folder):
    """A uniquely named folder owned by the current run, which can therefore safely delete its contents."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/{uuid4().hex}")

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """An unused folder inside the shared one that ``spark.checkpoint.dir`` names.

    Only a local session may leave that setting out, and then gets a temporary folder.
    """
    spark_context = spark.sparkContext
    scratch_root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not scratch_root:
        if spark_context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_root = _create_local_temp_dir()
    return Folder(spark, scratch_root) / f"{prefix}-{uuid4().hex}"


@cache
def _create_local_temp_dir() -> str:
    return "file:" + tempfile.mkdtemp(prefix="forecourt-")


def staged(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and read it back.

    This truncates the lineage of a result that several steps reuse, and the data survives executor loss.
    The scratch folder is deleted when the application exits.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "stage")
    df.write.options(**COMPRESSION_OPTIONS).parquet(folder.path)
    file_system, path = folder._resolve()
    file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder.path)
