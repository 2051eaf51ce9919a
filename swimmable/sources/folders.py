"""Folder utilities for any file system configured in Spark: HDFS, object storage or local disk."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class IncompleteOutputError(RuntimeError):
    """An output is missing or was only partially written."""


class StaleStateError(RuntimeError):
    """Stored state was built from different input or settings, so the job needs a new folder."""


@dataclass(frozen=True)
class Folder:
    """A folder path with the file system operations that the DataFrame API lacks."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not use Spark's default file system."""
        return (
            self._files()
            .makeQualified(self._locate("."))
            .toUri()
            .toASCIIString()
            .rstrip("/")
        )

    def store(self, rows: DataFrame) -> DataFrame:
        """Overwrite the folder with ``rows`` as Parquet and read them back."""
        rows.write.mode("overwrite").parquet(self.path)
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def create(self) -> None:
        self._files().mkdirs(self._locate("."))

    def has(self, name: str) -> bool:
        return self._files().exists(self._locate(name))

    def sizes(self) -> dict[str, int]:
        """Return each entry's size in bytes by name, or an empty dict if the folder is missing."""
        if not self.has("."):
            return {}
        entries = self._files().listStatus(self._locate("."))
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def stamps(self) -> dict[str, tuple[int, int]]:
        """Return each entry's size and modification time by name."""
        entries = self._files().listStatus(self._locate("."))
        return {
            e.getPath().getName(): (e.getLen(), e.getModificationTime())
            for e in entries
        }

    def read_text(self, name: str) -> str:
        stream = self._files().open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, name: str, n_bytes: int) -> bytes:
        stream = self._files().open(self._locate(name))
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files().create(self._locate(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._files().rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def discard(self) -> None:
        """Delete the folder recursively. Use only on folders created by this run."""
        self._files().delete(self._locate("."), True)
        self._files().cancelDeleteOnExit(self._locate("."))

    def discard_at_exit(self) -> None:
        """Delete the folder on application exit. Use only on this run's temporary folders."""
        self._files().deleteOnExit(self._locate("."))

    def _locate(self, name: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path, name)

    def _files(self):
        return self._locate(".").getFileSystem(self.spark._jsc.hadoopConfiguration())


@dataclass(frozen=True)
class CompletionMarker:
    """A marker file that records whether an ``output`` in the folder is complete."""

    folder: Folder
    output: str

    @classmethod
    def all_in(cls, folder: Folder) -> list[CompletionMarker]:
        matches = (re.fullmatch(r"_(.+)\.state", name) for name in folder.sizes())
        return [cls(folder, match[1]) for match in matches if match]

    def withdraw(self) -> None:
        self.folder.write_text(self._file, "writing")

    def finish(self) -> None:
        self.folder.write_text(self._file, "finished")

    def is_finished(self) -> bool:
        return (
            self.folder.has(self._file)
            and self.folder.read_text(self._file) == "finished"
        )

    def require(self) -> None:
        if not self.is_finished():
            raise IncompleteOutputError(
                f"{self.output} in {self.folder.path}: missing or unfinished"
            )

    @property
    def _file(self) -> str:
        return f"_{self.output}.state"


def list_input_files(*tables: DataFrame) -> list[tuple[str, str, tuple[int, int]]]:
    """Return ``(folder, name, (size, modification time))`` for each input file of ``tables``."""
    spark = tables[0].sparkSession
    files = sorted(
        unquote(path).rpartition("/") for df in tables for path in df.inputFiles()
    )
    file_stats = {
        parent: Folder(spark, parent).stamps() for parent in {file[0] for file in files}
    }
    return [(parent, name, file_stats[parent][name]) for parent, _, name in files]


def compute_files_digest(*tables: DataFrame) -> str:
    """Return a SHA-256 digest of the input files' paths, sizes and modification times."""
    return hashlib.sha256(repr(list_input_files(*tables)).encode()).hexdigest()
