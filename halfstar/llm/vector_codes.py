"""Product quantisation (Jégou, Douze and Schmid, 2011) in integer arithmetic, so that the codes are deterministic.

Each vector is scaled, floored and split into equal subvectors, and each subvector is encoded as the index of the
nearest centroid in its own codebook. The codebooks are trained on all vectors with Lloyd's algorithm. In an iteration,
each task assigns its vectors using ``exact_products`` and emits only per-centroid sums and counts, so vectors are never
shuffled.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, size

from halfstar.llm.arrays import to_binary_array, byte_view, lists
from halfstar.llm.batches import Batches, Columns, map_batches
from halfstar.llm.exact_products import find_nearest_centroids
from halfstar.sources.tables import create_local_table
from halfstar.storage.stored import StoredTable

# Number of distances a task computes at a time, small enough to fit in the CPU cache.
DISTANCES_PER_BATCH = 2**18

CODEBOOK_SCHEMA = "shape array<int>, entries array<bigint>, dimension int, scale int"


@dataclass(frozen=True)
class QuantizerParameters:
    """Quantiser hyperparameters.

    A component ``x`` is quantised to ``floor(scale * x)``. Codes use one byte per subvector, so ``n_entries`` (the
    number of centroids per codebook) is at most 256.
    """

    n_parts: int = 16
    n_entries: int = 64
    n_rounds: int = 2
    scale: int = 256


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks for vectors of length ``dimension``.

    ``entries`` holds the integer centroids, indexed by subvector, centroid and component.

    Input DataFrames need ``vec_id`` and ``embedding`` columns. Rows whose vector is null, or contains a null or
    non-finite value, are dropped. All other rows are used, including duplicates and rows with a null id. A component
    large enough that a squared distance could overflow 64 bits raises an error.
    """

    entries: np.ndarray
    dimension: int
    scale: int

    @classmethod
    def train(
        cls, vectors: DataFrame, parameters: QuantizerParameters = QuantizerParameters()
    ) -> "Codebooks":
        """Train the codebooks with k-means, initialised from the vectors with the smallest ids.

        Null ids sort last, and equal ids are ordered by vector. Each iteration moves every centroid to the floored mean
        of its subvectors. Distance ties go to the first centroid, and a centroid with an empty cluster is unchanged.

        ``dimension`` is the most common vector length (the largest on a tie), and vectors of other lengths are ignored.
        Vectors are zero-padded if it is not divisible by ``n_parts``. With fewer than ``n_entries`` vectors there is
        one centroid per vector, so empty input gives none. Other columns are ignored.
        """
        if (
            parameters.n_parts < 1
            or parameters.scale < 1
            or not 1 <= parameters.n_entries <= 256
        ):
            raise ValueError(
                "expected a positive scale and number of parts, and from 1 to 256 entries"
            )
        valid_df = _filter_valid_vectors(vectors.select("vec_id", "embedding"))
        length_counts = valid_df.groupBy(size("embedding").alias("length")).count()
        dimension = (
            length_counts.selectExpr("max(struct(count, length)).length").first()[0]
            or 0
        )
        train_df = valid_df.filter(size("embedding") == dimension)
        shape = parameters.n_parts, 0, max(1, math.ceil(dimension / parameters.n_parts))
        codebooks = cls(np.zeros(shape, np.int64), dimension, parameters.scale)
        seed_vectors = (
            train_df.orderBy(asc_nulls_last("vec_id"), "embedding")
            .limit(parameters.n_entries)
            .toArrow()
        )
        if not len(seed_vectors):
            return codebooks
        codebooks = replace(
            codebooks,
            entries=codebooks._cut(seed_vectors["embedding"].combine_chunks()),
        )
        for _ in range(parameters.n_rounds):
            codebooks = codebooks._refit(train_df)
        return codebooks

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load the codebooks most recently saved to ``path``."""
        row = StoredTable(spark, path).latest().first()
        return cls(
            np.array(row.entries, np.int64).reshape(row.shape), row.dimension, row.scale
        )

    def save(self, spark: SparkSession, path: str) -> None:
        row = self.entries.shape, self.entries.ravel(), self.dimension, self.scale
        StoredTable(spark, path).write(
            create_local_table(spark, [row], CODEBOOK_SCHEMA)
        )

    @property
    def sha256(self) -> str:
        """Digest of the comma-joined centroid values, which identifies the codebooks needed to decode a code."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vectors: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Encode each valid row, returning ``vec_id``, the binary ``code``, its ``error`` and the ``keep`` columns.

        ``error`` is the squared distance between the scaled vector and its reconstruction. ``code`` and ``error`` are
        null if the vector's length is not ``dimension`` or the codebooks are empty. Empty input gives an empty result.
        """
        valid_df = _filter_valid_vectors(
            vectors.select(col("vec_id").cast("bigint"), "embedding", *keep)
        )
        encoded_df = map_batches(
            valid_df,
            self._encode,
            f"code binary, error bigint, {valid_df.drop('embedding').schema.toDDL()}",
        )
        return encoded_df.select("vec_id", "code", "error", *keep)

    def decode(self, codes: DataFrame) -> DataFrame:
        """Return ``vec_id`` and the ``embedding`` reconstructed from each ``code``. A null code decodes to null."""
        codes_df = codes.select(col("vec_id").cast("bigint"), "code")
        return map_batches(
            codes_df, self._decode, "vec_id bigint, embedding array<double>"
        )

    def _refit(self, vectors: DataFrame) -> "Codebooks":
        partial_sums = map_batches(
            vectors.select("embedding"),
            self._add_up,
            "place bigint, total bigint, n bigint",
        )
        sums = partial_sums.groupBy("place").agg(
            F.sum(col("total").cast("decimal(28)")), F.sum("n")
        )
        centroids = self.entries.copy()
        for flat_index, total, n in sums.collect():
            centroids.flat[flat_index] = int(total) // n
        return replace(self, entries=centroids)

    def _cut(self, vectors: pa.Array) -> np.ndarray:
        """Scale, floor and split the vectors into an integer array indexed by subvector, vector and component."""
        n_subvectors, _, sub_dim = self.entries.shape
        scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * self.scale)
        limit = math.isqrt((2**63 - 1) // (4 * n_subvectors * sub_dim))
        if np.abs(scaled).max(initial=0) > limit:
            raise ValueError(
                f"squared distances need more than 64 bits for components beyond {limit / self.scale:g}"
            )
        padded = np.zeros((len(vectors), n_subvectors * sub_dim), np.int64)
        padded[:, : self.dimension] = scaled.reshape(len(vectors), self.dimension)
        return np.ascontiguousarray(
            padded.reshape(len(vectors), n_subvectors, sub_dim).swapaxes(0, 1)
        )

    def _portions(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        chunk_size = 1 + DISTANCES_PER_BATCH // max(1, self.entries[..., 0].size)
        return (
            batch.slice(offset, chunk_size)
            for batch in batches
            for offset in range(0, len(batch), chunk_size)
        )

    def _add_up(self, batches: Batches) -> Iterator[Columns]:
        """Yield the flat index ``place``, sum ``total`` and count ``n`` for each component of each used centroid."""
        n_subvectors, n_centroids, sub_dim = self.entries.shape
        totals, counts = np.zeros((2, self.entries.size), np.int64)
        for batch in self._portions(batches):
            subvectors = self._cut(batch["embedding"])
            centroid_ids = (
                find_nearest_centroids(subvectors, self.entries)[0]
                + n_centroids * np.arange(n_subvectors)[:, None]
            )
            flat_indices = (
                sub_dim * centroid_ids[..., None] + np.arange(sub_dim)
            ).ravel()
            np.add.at(totals, flat_indices, subvectors.ravel())
            counts += np.bincount(flat_indices, minlength=len(counts))
        used_indices = np.flatnonzero(counts)
        yield {
            "place": used_indices,
            "total": totals[used_indices],
            "n": counts[used_indices],
        }

    def _encode(self, batches: Batches) -> Iterator[Columns]:
        for batch in self._portions(batches):
            is_encodable = (
                batch["embedding"].value_lengths().to_numpy() == self.dimension
            ) & bool(self.entries.size)
            encoded = {
                "code": pa.nulls(len(batch), pa.binary()),
                "error": pa.nulls(len(batch), pa.int64()),
            }
            if is_encodable.any():
                nearest, distances = find_nearest_centroids(
                    self._cut(batch["embedding"].filter(is_encodable)), self.entries
                )
                codes = to_binary_array(
                    nearest.T.astype(np.uint8).ravel(),
                    np.arange(0, nearest.size + 1, len(nearest)),
                )
                encoded = {
                    "code": _restore_nulls(codes, is_encodable),
                    "error": _restore_nulls(pa.array(distances.sum(0)), is_encodable),
                }
            yield dict(zip(batch.schema.names, batch.columns)) | encoded

    def _decode(self, batches: Batches) -> Iterator[Columns]:
        n_subvectors, _, sub_dim = self.entries.shape
        for batch in self._portions(batches):
            codes = byte_view(batch["code"].drop_null())[0].reshape(-1, n_subvectors)
            scaled = self.entries[np.arange(n_subvectors), codes].reshape(
                len(codes), n_subvectors * sub_dim
            )[:, : self.dimension]
            vectors = lists(
                (scaled / self.scale).ravel(),
                np.arange(len(codes) + 1) * self.dimension,
            )
            has_code = pc.is_valid(batch["code"]).to_numpy(zero_copy_only=False)
            yield {
                "vec_id": batch["vec_id"],
                "embedding": _restore_nulls(vectors, has_code),
            }


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows whose embedding is null or contains a null or non-finite value.

    Spark orders NaN above infinity, so the ``array_max`` check also rejects NaN. ``array_contains`` returns null when
    the array has a null element and no match, which filters out those rows too.
    """
    return vectors.filter(
        "NOT array_contains(embedding, float('-inf')) AND coalesce(array_max(embedding), 0) < float('inf')"
    )


def _restore_nulls(values: pa.Array, is_valid: np.ndarray) -> pa.Array:
    return values.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
