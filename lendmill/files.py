"""Small-file operations using the Hadoop FileSystem API, so any URI that Spark can read is supported."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file systems available to a Spark session."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        fs, hadoop_path = self._locate(folder)
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def stamp(self, path: str) -> tuple[int, int]:
        """Return the size and modification time, used to detect a new version of a file or directory."""
        fs, hadoop_path = self._locate(path)
        return (
            fs.getContentSummary(hadoop_path).getLength(),
            fs.getFileStatus(hadoop_path).getModificationTime(),
        )

    def parquet_schema(self, path: str) -> str:
        """Return the schema from a Parquet file's footer as a string."""
        parquet = self._jvm.org.apache.parquet
        metadata_filter = (
            parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
        )
        footer = parquet.hadoop.ParquetFileReader.readFooter(
            self._configuration, self._path(path), metadata_filter
        )
        return footer.getFileMetaData().getSchema().toString()

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not already exist."""
        fs, target_path = self._locate(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(self._path(source), target_path):
            raise FileExistsError(
                f"Could not create {target}; another job may have written it first."
            )

    def remove_now(self, scratch_dir: str) -> None:
        """Recursively delete a scratch directory created by this application."""
        fs, hadoop_path = self._locate(scratch_dir)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self, scratch_dir: str) -> None:
        """Mark a scratch directory created by this application for deletion on exit."""
        fs, hadoop_path = self._locate(scratch_dir)
        fs.deleteOnExit(hadoop_path)

    def read_json(self, path: str) -> Any:
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"{path} does not exist.")
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Atomically create a new JSON file by writing a temporary file and renaming it."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


class Journal:
    """Append-only log stored as a directory of numbered JSON entries. The latest entry is the current one."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = FileSystemClient(spark)
        self._folder = folder

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Numbers are contiguous, so binary search avoids a listing."""
        upper_bound = 1
        while self._files.exists(self._entry(upper_bound)):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda n: not self._files.exists(self._entry(n))
        )

    def read(self, entry_number: int) -> Any:
        return self._files.read_json(self._entry(entry_number))

    def write(self, entry_number: int, content: Any) -> None:
        """Write the entry at `entry_number`. Fails if a concurrent writer has already created it."""
        self._files.write_json(self._entry(entry_number), content)

    def last(self) -> Any:
        """Return the latest entry, or None if the journal is empty."""
        entry_number = self.last_number()
        return self.read(entry_number) if entry_number else None

    def add(self, content: Any) -> int:
        """Append an entry and return its number."""
        entry_number = self.last_number() + 1
        self.write(entry_number, content)
        return entry_number

    def _entry(self, entry_number: int) -> str:
        return f"{self._folder}/{entry_number:08d}.json"
