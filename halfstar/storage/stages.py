"""Persisted job stages, so that a rerun recomputes only missing or stale outputs."""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from halfstar import __version__
from halfstar.storage.scratch import new_scratch_path
from halfstar.storage.stored import StoredTable, tag_of

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stages:
    """A job's stage tables, each tagged with a fingerprint of its inputs and settings.

    ``reused`` records, for each table requested so far, whether an up-to-date version already existed.
    """

    spark: SparkSession
    folder: str
    fingerprint: str = __version__
    prefix: str = ""
    reused: dict[str, bool] = field(default_factory=dict)

    @classmethod
    def for_inputs(
        cls, spark: SparkSession, folder: str, *input_paths: str
    ) -> "Stages":
        """Create stages in ``folder`` that are invalidated when any file under the input paths changes."""
        return cls(spark, folder).given(
            inputs=input_paths, files=_fingerprint_files(spark, list(input_paths))
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Stages":
        """Create stages in a new scratch directory."""
        return cls(spark, new_scratch_path(spark, "stages"))

    def given(self, **settings: object) -> "Stages":
        """Return a copy whose fingerprint covers these settings in addition to all earlier ones."""
        payload = repr((self.fingerprint, sorted(settings.items())))
        return replace(
            self, fingerprint=hashlib.sha256(payload.encode()).hexdigest()[:16]
        )

    def within(self, name: str) -> "Stages":
        """Return a copy scoped to a subdirectory."""
        return replace(self, prefix=f"{self.prefix}{name}/")

    def location(self, name: str = "") -> str:
        return f"{self.folder}/{self.prefix}{name}".rstrip("/")

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table if it is committed and up to date; otherwise build and store it."""
        table = StoredTable(self.spark, self.location(name))
        part = table.newest_part()
        is_current = part is not None and tag_of(part) == self.fingerprint
        self.reused[self.prefix + name] = is_current
        log.info("%s %s", "reusing" if is_current else "building", table.folder)
        return (
            table.read([part]) if is_current else table.write(build(), self.fingerprint)
        )


def _fingerprint_files(spark: SparkSession, paths: list[str]) -> tuple:
    """Hash the names, sizes and modification times of the files under ``paths`` without reading their contents."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return tuple(
        files.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )
