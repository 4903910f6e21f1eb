"""Directory operations on the cluster's file system, using Spark's own Hadoop client."""

from __future__ import annotations

import hashlib
import uuid
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import SparkSession

_MAX_NAME_LENGTH = 120


def safe_name(text: str) -> str:
    """Encode any string as a short file name that is safe from path traversal and globbing."""
    name = quote(text, safe="").replace(".", "%2E")
    return (
        name
        if len(name) <= _MAX_NAME_LENGTH
        else hashlib.sha256(text.encode()).hexdigest()
    )


class Folder:
    """A directory path with the metadata operations that jobs need. It never handles row data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # Each JVM call is a round trip, so cache lookups and share the cache with child folders.
        self._looked_up = {}

    def __truediv__(self, name: str) -> Folder:
        child = Folder(self.spark, f"{self.path}/{name}")
        child._looked_up = self._looked_up
        return child

    @cached_property
    def hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @property
    def file_system(self):
        if "file system" not in self._looked_up:
            hadoop_conf = self.spark._jsc.hadoopConfiguration()
            self._looked_up["file system"] = self.hadoop_path.getFileSystem(hadoop_conf)
        return self._looked_up["file system"]

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def qualified_path(self) -> str:
        """Return the fully qualified absolute path, including its scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def make(self) -> Folder:
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with `prefix`, or [] if the folder is missing."""
        if not self.exists():
            return []
        # Fetch all paths in one JVM call; a call per entry would make large listings slow.
        statuses = self.file_system.listStatus(self.hadoop_path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if name.startswith(prefix))

    def size_bytes(self) -> int:
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def read_text(self, name: str) -> str:
        stream = self.file_system.open((self / name).hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_empty(self, name: str) -> None:
        self.file_system.create((self / name).hadoop_path, False).close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small file that appears whole or not at all; fail if it exists already."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        target = self / name
        if target.exists():
            raise FileExistsError(target.path)
        self._write(temp_name, text)
        self.rename(temp_name, name)

    def claim(self, name: str, file_name: str, text: str) -> bool:
        """Try to create folder `name` with one small file, and return whether this call created it.

        If the target already exists, the rename moves the temporary folder inside it without
        overwriting the existing file, so this is atomic on any file system with atomic renames.
        """
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self._write(f"{temp_name}/{file_name}", text)
        self.rename(temp_name, name)
        return not (self / name / temp_name).exists()

    def rename(self, name: str, new_name: str) -> None:
        if not self.file_system.rename(
            (self / name).hadoop_path, (self / new_name).hadoop_path
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _write(self, name: str, text: str) -> None:
        stream = self.file_system.create((self / name).hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _java(self, class_name: str):
        if class_name not in self._looked_up:
            self._looked_up[class_name] = getattr(self.spark._jvm, class_name)
        return self._looked_up[class_name]
