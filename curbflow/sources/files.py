"""File system operations that Spark's readers and writers don't provide, for any Hadoop URI."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of a path, in the format Spark uses for input files."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically, without overwriting an existing one."""
        with self.drafting(path) as staging_path:
            fs, hadoop_path = self._locate(staging_path)
            stream = fs.create(hadoop_path, False)
            try:
                stream.write(content)
            finally:
                stream.close()

    def create_table(self, path: str, df: DataFrame) -> None:
        """Write a Parquet directory atomically, unless it already exists."""
        if not self.exists(path):
            with self.drafting(path) as staging_path:
                df.write.parquet(staging_path)

    @contextmanager
    def drafting(self, path: str) -> Iterator[str]:
        """Yield a staging path and rename it to `path` if the block succeeds."""
        staging_path = new_staging_path(path.rpartition("/")[0])
        yield staging_path
        self.publish(staging_path, path)

    def publish(self, staging_path: str, path: str) -> None:
        """Commit staged output by renaming it to `path`, failing if `path` already exists."""
        fs, target = self._locate(path)
        if fs.exists(target) or not fs.rename(self._locate(staging_path)[1], target):
            raise FileExistsError(f"Another writer created {path} first.")

    def date_in_name_order(self, staging_path: str) -> None:
        """Set modification times 1 ms apart in name order, as streams read the oldest files first."""
        names = self.names_in(staging_path)
        now_ms = time.time_ns() // 1_000_000
        for mtime_ms, name in enumerate(names, now_ms - len(names)):
            fs, hadoop_path = self._locate(f"{staging_path}/{name}")
            fs.setTimes(hadoop_path, mtime_ms, -1)

    def next_generation(self, path: str) -> AbstractContextManager[str]:
        """Stage and commit the next generation of `path`, leaving earlier generations intact."""
        return self.drafting(self.unused(path))

    def newest(self, path: str) -> str:
        """Return the latest generation's path. Generations are `path`, `path.2`, `path.3`, etc."""
        return _generation(path, self._generations(path))

    def unused(self, path: str) -> str:
        """Return the next generation's path."""
        return _generation(path, self._generations(path) + 1)

    def remove_scratch(self, scratch_path: str) -> None:
        """Recursively delete a scratch directory created by this application."""
        fs, hadoop_path = self._locate(scratch_path)
        fs.delete(hadoop_path, True)

    def remove_scratch_at_exit(self, scratch_path: str) -> None:
        """Mark a scratch directory created by this application for deletion on exit."""
        fs, hadoop_path = self._locate(scratch_path)
        fs.deleteOnExit(hadoop_path)

    def _generations(self, path: str) -> int:
        return next(n for n in count() if not self.exists(_generation(path, n + 1)))


def new_staging_path(directory: str) -> str:
    """Return a unique path in `directory` with a name that Spark's readers ignore."""
    return f"{directory}/_draft-{uuid.uuid4().hex}"


def _generation(path: str, generation: int) -> str:
    return f"{path.rstrip('/')}.{generation}" if generation > 1 else path
