"""Small-file access through the Hadoop FileSystem API, supporting any path Spark can read."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder on the cluster's storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Count the files under this folder without fetching their names."""
        return self._fs.getContentSummary(self._path).getFileCount()

    def names(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def last_number(self) -> int:
        """Return the highest number among entries named like ``12`` or ``12.json``; -1 if none."""
        stems = (name.partition(".")[0] for name in self.names())
        return max((int(stem) for stem in stems if stem.isdigit()), default=-1)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a temporary subfolder. Only that subfolder is deleted when Spark exits."""
        temp_folder = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_folder.make_folder()
        self._fs.deleteOnExit(temp_folder._path)
        return temp_folder.path

    def remove(self) -> None:
        """Delete this folder recursively. Use only on folders that the caller has just created."""
        self._fs.delete(self._path, True)

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file in this folder."""
        stream = self._fs.open((self / name)._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file in this folder. The file must not already exist."""
        temp_file = self / f".{uuid.uuid4().hex}.tmp"
        target = self / name
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(json.dumps(content), "utf-8"))
        finally:
            stream.close()
        if target.exists() or not self._fs.rename(temp_file._path, target._path):
            raise FileExistsError(f"another writer has already created {target.path}")
