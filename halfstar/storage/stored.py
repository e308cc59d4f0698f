"""Versioned result tables that stay consistent when a job is interrupted or rerun."""

import re
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from halfstar.storage.filesystem import (
    SUCCESS_MARKER_OPTION,
    OwnedFolder,
    exists,
    list_names,
)
from halfstar.storage.scratch import read_written_table

PART_NAME_PATTERN = re.compile(r"(?P<number>[0-9]{8})-(?P<tag>[\w.-]+)")


def tag_of(part: str) -> str:
    return PART_NAME_PATTERN.fullmatch(part)["tag"]


def parse_part_number(part: str) -> int:
    return int(PART_NAME_PATTERN.fullmatch(part)["number"])


class StoredTable:
    """A versioned table stored as a directory of Parquet parts named ``<number>-<tag>``.

    Each write creates a new part, which is committed once Spark writes its ``_SUCCESS`` marker. Parts are never
    overwritten, so readers never see a partial write. The tag identifies a part's inputs, which lets a job skip
    completed work. Each part is a full snapshot of the table, and the latest one is live. Concurrent writers are not
    supported. If a ``schema`` is declared, the table reads as empty before the first write.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._written: list[OwnedFolder] = []

    def parts(self, tag: str | None = None) -> Iterator[str]:
        """Yield the names of the committed parts, newest first, optionally filtered by tag."""
        for name in reversed(self._names()):
            if tag in (None, tag_of(name)) and self._is_finished(name):
                yield name

    def newest_part(self, tag: str | None = None) -> str | None:
        return next(self.parts(tag), None)

    def read(self, parts: Sequence[str]) -> DataFrame:
        if not parts and not self.schema:
            raise FileNotFoundError(f"no finished table in {self.folder}")
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*(f"{self.folder}/{part}" for part in parts))

    def latest(self, tag: str | None = None) -> DataFrame:
        part = self.newest_part(tag)
        return self.read([part] if part else [])

    def live_parts(self) -> list[str]:
        """Return the names of the parts that make up the current table, newest first."""
        return list(islice(self.parts(), 1))

    def superseded(self) -> list[str]:
        """Return the paths of older parts, committed or not, that are no longer live and can be expired."""
        live = self.live_parts()
        return [
            f"{self.folder}/{name}"
            for name in self._names()
            if live and name < live[0] and name not in live
        ]

    def next_part(self, tag: str) -> str:
        """Return the path for a new part, numbered after all existing parts, including uncommitted ones."""
        names = self._names()
        part_number = parse_part_number(names[-1]) + 1 if names else 1
        name = f"{part_number:08d}-{tag}"
        if not PART_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a tag consists of letters, digits, '_', '.' and '-', unlike {tag!r}"
            )
        return f"{self.folder}/{name}"

    def write(self, df: DataFrame, tag: str = "full") -> DataFrame:
        """Write a DataFrame as a new part and read it back."""
        part = OwnedFolder(self.spark, self.next_part(tag))
        df.write.option(SUCCESS_MARKER_OPTION, True).parquet(part.location)
        self._written.append(part)
        return read_written_table(self.spark, part.location, df.schema)

    def write_once(self, df: DataFrame, tag: str) -> DataFrame:
        """Like ``write``, but idempotent: if a committed part has the same tag, return it instead."""
        return self.latest(tag) if self.newest_part(tag) else self.write(df, tag)

    def release_superseded(self, keep: int = 2) -> None:
        """Delete all but the latest ``keep`` parts written by this instance. Parts from earlier runs are retained."""
        while len(self._written) > keep:
            self._written.pop(0).remove()

    def _is_finished(self, name: str) -> bool:
        return exists(self.spark, f"{self.folder}/{name}/_SUCCESS")

    def _names(self) -> list[str]:
        return [
            name
            for name in list_names(self.spark, self.folder)
            if PART_NAME_PATTERN.fullmatch(name)
        ]
