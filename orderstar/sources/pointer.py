"""A versioned pointer to the current table folders, on any file system that Spark can access."""

import json
from bisect import bisect_left
from uuid import uuid4

from pyspark.sql import SparkSession


class ConcurrentUpdate(RuntimeError):
    """Another job updated the pointer after this one read it. Nothing was committed."""


class Pointer:
    """A versioned, single-writer JSON value. Each commit adds a numbered file and overwrites nothing."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path, self._files = _get_file_system(spark, folder)
        self._folder = folder

    def read(self) -> tuple[int, dict]:
        """Return the latest version number and its value."""
        upper_bound = 1
        while self._exists(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, key=lambda v: not self._exists(v)
        )
        if not version:
            return 0, {}
        stream = self._files.open(self._file(version))
        try:
            return version, json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def move(self, base_version: int, value: dict) -> None:
        temp_path = self._path(f"{self._folder}/draft-{uuid4().hex}")
        version = base_version + 1
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if self._exists(version) or not self._files.rename(
            temp_path, self._file(version)
        ):
            raise ConcurrentUpdate(f"another job is writing to {self._folder}")

    def _file(self, version: int):
        return self._path(f"{self._folder}/{version:010d}.json")

    def _exists(self, version: int) -> bool:
        return self._files.exists(self._file(version))


def list_names_with_prefix(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted names of a folder's direct children that start with ``prefix``."""
    hadoop_path, fs = _get_file_system(spark, folder)
    names = [
        status.getPath().getName() for status in fs.listStatus(hadoop_path(folder))
    ]
    return sorted(name for name in names if name.startswith(prefix))


def _get_file_system(spark: SparkSession, folder: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    return hadoop_path, hadoop_path(folder).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
