"""Small-file I/O and listings on Hadoop-compatible file systems (HDFS, object stores, local)."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.errors import MissingTableError


class Folder:
    """A folder accessed by URI using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = str(uri).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path_class(self.uri).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        """Return the URI of an entry in this folder."""
        return f"{self.uri}/{name}"

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, including the scheme that non-Spark readers require."""
        return self._fs.makeQualified(self._path_class(self.uri)).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._path_class(self.uri))

    def exists(self) -> bool:
        return self._fs.exists(self._path_class(self.uri))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path_class(self.path(name)))

    def size(self) -> int:
        """Return the total size in bytes of all files at this location."""
        return self._fs.getContentSummary(self._path_class(self.uri)).getLength()

    def names(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._fs.listStatus(self._path_class(self.uri))
        return [entry.getPath().getName() for entry in entries]

    def first_file_in(self, name: str) -> str | None:
        """Return the lexicographically first part file name in a subfolder, if any."""
        part_files = self._fs.globStatus(self._path_class(self.path(f"{name}/part-*")))
        return part_files[0].getPath().getName() if part_files else None

    def write_json(self, name: str, content: dict[str, Any]) -> None:
        self.write_text(name, json.dumps(content, indent=1, sort_keys=True))

    def write_text(self, name: str, content: str) -> None:
        stream = self._fs.create(self._path_class(self.path(name)), True)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> dict[str, Any] | None:
        """Parse a JSON file. Return None if it is missing, or ``{}`` if truncated or invalid."""
        if not self.has(name):
            return None
        stream = self._fs.open(self._path_class(self.path(name)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return {}
        finally:
            stream.close()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest of the names, sizes and modification times of the files at ``path``."""
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return "{}:{}".format(*list_files(spark, path).agg(F.count("*"), digest).first())


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one metadata row per file at ``path``. Spark lists the files without reading them."""
    if not Folder(spark, path).exists():
        raise MissingTableError(f"{path} does not exist")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(path).drop("content")
