"""Existence checks, listings, moves and marker files on any Hadoop-compatible file system."""

import json
import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Hadoop FileSystem wrapper that resolves paths and URIs with the session's Hadoop config."""

    def __init__(self, spark: SparkSession):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file. The path must exist."""
        fs, hadoop_path = self._resolve(path)
        return fs.getFileStatus(hadoop_path).isFile()

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI, as used in Spark's file metadata."""
        fs, hadoop_path = self._resolve(path)
        return (
            self._path_class(fs.makeQualified(hadoop_path).toString())
            .toUri()
            .toString()
        )

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """Return sorted glob matches relative to ``directory``; empty if it does not exist."""
        fs, hadoop_path = self._resolve(f"{escape_glob(directory)}/{pattern}")
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in matches)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        fs, hadoop_path = self._resolve(target)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        if not fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def read_json(self, path: str) -> dict:
        """Read and parse a JSON marker file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, path: str, content: dict) -> None:
        """Atomically create a JSON marker file at ``path``, which must not already exist."""
        fs, hadoop_path = self._resolve(path)
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)
