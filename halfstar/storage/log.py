"""Append-only tables that use compaction to limit their number of parts."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar.storage.filesystem import get_size_bytes
from halfstar.storage.stored import StoredTable, parse_part_number, tag_of

# Compaction extends to an older part only if it is at most this many times the combined size of the newer parts.
MERGE_RATIO = 2

MERGED_TAG = re.compile(r"merged-from-(?P<first>[0-9]+)")


@dataclass(frozen=True)
class CompactionPolicy:
    """The maximum number of live parts in a log, and the number of superseded parts retained for active readers."""

    max_parts: int = 16
    retained_parts: int = 16

    def __post_init__(self) -> None:
        if self.max_parts < 2 or self.retained_parts < 0:
            raise ValueError(
                "a log needs room for two parts, and cannot retain fewer than none"
            )


class LogTable(StoredTable):
    """An append-only table whose contents are the union of its live parts.

    At the part limit, the newest parts are compacted into one whose tag records which parts it replaces. Those stay
    live until it is committed, so an interruption cannot lose or duplicate rows. A large old part is rewritten only
    once the newer parts reach a comparable size. Only superseded parts written by this instance are ever deleted;
    ``superseded`` lists the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | None = None,
        policy: CompactionPolicy = CompactionPolicy(),
    ) -> None:
        super().__init__(spark, folder, schema)
        self.upkeep = policy

    def live_parts(self) -> list[str]:
        live, min_covered_batch = [], float("inf")
        for name in reversed(self._names()):
            if parse_part_number(name) < min_covered_batch and self._is_finished(name):
                live.append(name)
                min_covered_batch = _first_batch_number(name)
        return live

    def batches_after(self, part_number: int) -> list[str]:
        """Return the live, uncompacted parts numbered above ``part_number``, newest first."""
        return [
            part
            for part in self.live_parts()
            if part_number < parse_part_number(part) == _first_batch_number(part)
        ]

    def read_all(self) -> DataFrame:
        return self.read(self.live_parts())

    def append(self, df: DataFrame, tag: str = "batch") -> DataFrame:
        """Append a batch and read it back. Compaction runs first, so the latest batch stays in its own part."""
        if len(live := self.live_parts()) >= self.upkeep.max_parts:
            self._merge_newest(live)
        return self.write(df, tag)

    def append_once(self, df: DataFrame, tag: str) -> DataFrame:
        """Like ``append``, but idempotent when the latest batch is replayed."""
        return self.latest(tag) if self.newest_part(tag) else self.append(df, tag)

    def condense(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain during compaction; by default, all of them."""
        return df

    def _merge_newest(self, live: list[str]) -> None:
        sizes = [get_size_bytes(self.spark, f"{self.folder}/{part}") for part in live]
        n = len(live) - self.upkeep.max_parts + 2
        while n < len(live) and sizes[n] <= MERGE_RATIO * sum(sizes[:n]):
            n += 1
        self.write(
            self.condense(self.read(live[:n])),
            f"merged-from-{_first_batch_number(live[n - 1])}",
        )
        superseded = set(self.superseded())
        owned_parts = [part for part in self._written if part.location in superseded]
        for part in owned_parts[
            : max(0, len(owned_parts) - self.upkeep.retained_parts)
        ]:
            part.remove()
            self._written.remove(part)


def _first_batch_number(part: str) -> int:
    """Return the number of the oldest batch contained in a part."""
    tag_match = MERGED_TAG.fullmatch(tag_of(part))
    return int(tag_match["first"]) if tag_match else parse_part_number(part)
