"""Bulk shuffling of small records. A *packet* is a single row holding all of a batch's records for one shard.

Each record field is stored in its own binary column, so runs of equal values compress very well.
A record's shard must be a deterministic function of the record, so that a retried task routes it to the same shard.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.llm.arrays import to_binary_array, byte_view, find_group_offsets
from halfstar.llm.batches import Columns
from halfstar.storage.sizes import get_shuffle_partitions


class PacketCodec(NamedTuple):
    """Packet encoder and decoder, defined by the NumPy dtype of each field."""

    types: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(["shard bigint", *(f"{name} binary" for name in self.types)])

    def pack(self, shards: np.ndarray, **fields: np.ndarray) -> dict:
        """Encode records, already sorted by shard, as packets. Each field has one value or row of values per record."""
        offsets, packed = find_group_offsets(shards), {}
        for name, values in fields.items():
            data = np.ascontiguousarray(values, self.types[name])
            packed[name] = to_binary_array(data.ravel(), offsets * data[:1].size)
        return packed | {"shard": shards[offsets[:-1]]}

    def unpack(self, packets: pa.RecordBatch) -> Columns:
        return {
            name: byte_view(packets[name])[0].view(dtype)
            for name, dtype in self.types.items()
        }


def argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by shard."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def deliver(packets: DataFrame, *order: str) -> DataFrame:
    """Assign shards to partitions round-robin, then sort each partition by shard and the ``order`` columns."""
    n_partitions = get_shuffle_partitions(packets.sparkSession)
    return packets.repartitionById(
        n_partitions, expr(f"int(shard % {n_partitions})")
    ).sortWithinPartitions("shard", *order)
