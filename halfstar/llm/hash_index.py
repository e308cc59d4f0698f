"""Exact deduplication with an extendible hash index on shared storage, using only built-in Spark functions.

A text's *key* is its hash. The leading bits of a key select a slot of the *directory*, which points to a *bucket*: a
range of keys with a common prefix. An overflowing bucket is split in two, which doubles the directory (Fagin et al.,
"Extendible Hashing", 1979). Each task owns a contiguous range of buckets. It sorts each key's texts bytewise to build
the key's collision *chain*, with one *link* per distinct text. A hash match alone never makes two texts duplicates.

A key that occurs only once needs no comparison, so the text's digest is shuffled instead of the text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    dense_rank,
    expr,
    isnotnull,
    lit,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.corpus import ascii_lower, with_row_ids, null_to_empty, exclude_rows
from halfstar.llm.workspace import workspace
from halfstar.operators.joins import Salting
from halfstar.storage.scratch import materialize, new_scratch_path
from halfstar.storage.sizes import get_shuffle_partitions
from halfstar.storage.stored import StoredTable, tag_of

KEY_BITS = 62

# Cap the directory at about a million slots to bound its broadcast size. Beyond that, buckets grow without splitting.
MAX_DEPTH = 20

# The default bucket capacity is chosen so that each task owns roughly this many buckets or more.
BUCKETS_PER_OWNER = 8

# Maximum size, in 64-bit words, of the broadcast bitmap that flags duplicate keys. A false positive only shuffles a
# text unnecessarily and does not affect the result.
FLAG_WORDS = 2**22

# A lookup that needs more buckets than this does a full scan, since it would touch nearly every file anyway.
LISTED_BUCKETS = 1000


@dataclass(frozen=True)
class HashIndex:
    """A persisted extendible hash index.

    ``directory`` maps each of the ``2 ** depth`` values of ``slot`` to its ``bucket`` (identified by the bucket's first
    slot) and ``local_depth``. ``entries`` has one row per document, in files clustered by key range: ``row_id``,
    ``doc_id``, ``bucket``, ``key``, ``link``, ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.
    """

    directory: DataFrame
    entries: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        capacity: int | None = None,
        key_bits: int = KEY_BITS,
    ) -> "HashIndex":
        """Build an index of the documents under ``folder`` or a scratch path, with at most ``capacity`` keys per bucket."""
        return _build_index(with_row_ids(documents), folder, capacity, key_bits)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "HashIndex":
        """Load the latest completely written index from ``folder``."""
        entries_table = StoredTable(spark, f"{folder}/entries")
        latest_entries = entries_table.latest()
        return cls(
            StoredTable(spark, f"{folder}/directory").read(
                [tag_of(entries_table.newest_part())]
            ),
            latest_entries,
        )

    def find(self, documents: DataFrame) -> DataFrame:
        """Look up documents and return each one's ``doc_id``, ``is_known`` and the indexed duplicate's ``keep_id``.

        The index stores no text, so chain entries are matched by SHA-256. Small lookups read only the files that
        contain their buckets. Input rows are handled as in ``find_exact_duplicates``.
        """
        texts = documents.select(
            "doc_id", ascii_lower(null_to_empty("text")).alias("text")
        )
        probes = materialize(
            _assign_buckets(texts, self.directory).select(
                "doc_id", "bucket", "key", _text_digest()
            )
        )
        kept_entries = self.entries.filter("kept").select(
            "bucket", "key", "text_sha256", "keep_id", "kept"
        )
        buckets = [
            row.bucket
            for row in probes.select("bucket")
            .distinct()
            .limit(LISTED_BUCKETS + 1)
            .collect()
        ]
        if len(buckets) <= LISTED_BUCKETS:
            kept_entries = kept_entries.filter(col("bucket").isin(buckets))
        joined = probes.join(kept_entries, ["bucket", "key", "text_sha256"], "left")
        return joined.select("doc_id", isnotnull("kept").alias("is_known"), "keep_id")


def find_exact_duplicates(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they are byte-identical after ASCII lowercasing; null text equals empty text. Exactly one
    row per duplicate group is kept: the one with the largest ``doc_id``. Null ids sort first, and repeated rows count
    as duplicates. Other columns are ignored, and empty input yields an empty result.
    """
    return HashIndex.build(documents, folder).entries.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    rows = with_row_ids(documents)
    return exclude_rows(
        rows, _build_index(rows, None, None, KEY_BITS).entries.filter("NOT kept")
    )


def _build_index(
    rows: DataFrame, folder: str | None, capacity: int | None, key_bits: int
) -> HashIndex:
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "index")
    directory_table = StoredTable(spark, f"{folder}/directory")
    texts = rows.select("row_id", "doc_id", ascii_lower(col("text")).alias("text"))
    with workspace(texts) as [texts]:
        key_counts = materialize(
            texts.groupBy(_hash_key(key_bits)).agg(count("*").alias("n"))
        )
        directory = directory_table.write(
            _grow_directory(key_counts, capacity, key_bits)
        )
        bucketed = _keep_colliding_texts(_assign_buckets(texts, directory), key_counts)
        chains = materialize(
            _form_chains(
                _partition_by_owner(bucketed, Salting.of_counts(key_counts, "key"))
            )
        )
        by_owner = _merge_salted_chains(chains).repartitionById(
            get_shuffle_partitions(spark), "owner"
        )
        entries = by_owner.sortWithinPartitions("key").drop("owner")
        return HashIndex(
            directory,
            StoredTable(spark, f"{folder}/entries").write(
                entries, directory_table.newest_part()
            ),
        )


def _hash_key(key_bits: int) -> Column:
    return shiftrightunsigned(xxhash64("text"), 64 - key_bits).alias("key")


def _text_digest() -> Column:
    return sha2("text", 256).alias("text_sha256")


def _grow_directory(
    key_counts: DataFrame, capacity: int | None, key_bits: int
) -> DataFrame:
    """Start at a depth the key count already requires, and double the directory until no bucket overflows."""
    spark = key_counts.sparkSession
    n_keys = key_counts.count()
    capacity = capacity or 1 + n_keys // (
        BUCKETS_PER_OWNER * get_shuffle_partitions(spark)
    )
    max_depth = min(MAX_DEPTH, key_bits)
    depth = min(max_depth, max(0, (n_keys // capacity).bit_length() - 1))
    directory = spark.range(0, 2**depth, 1, 1).select(
        col("id").alias("slot"), lit(depth).alias("local_depth")
    )
    while depth < max_depth:
        # A bucket spanning several slots already passed the capacity check, so each overflowing bucket is one slot.
        slot_counts = key_counts.groupBy(
            shiftright("key", key_bits - depth).alias("slot")
        ).count()
        overflowing = materialize(slot_counts.filter(col("count") > capacity))
        if overflowing.isEmpty():
            break
        directory = directory.join(broadcast(overflowing), "slot", "left").selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "local_depth + int(count IS NOT NULL) AS local_depth",
        )
        depth += 1
    first_slot = f"shiftleft(shiftright(slot, {depth} - local_depth), {depth} - local_depth) AS bucket"
    return directory.selectExpr(
        "slot",
        first_slot,
        "local_depth",
        f"{depth} AS depth",
        f"{key_bits} AS key_bits",
    )


def _assign_buckets(texts: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each text's ``key``, its ``bucket`` and the ``depth`` of the directory."""
    depth, key_bits = directory.select("depth", "key_bits").first()
    with_slots = texts.select("*", _hash_key(key_bits)).withColumn(
        "slot", shiftright("key", key_bits - depth)
    )
    return with_slots.join(
        broadcast(directory.select("slot", "bucket", "depth")), "slot", "left"
    )


def _keep_colliding_texts(bucketed: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Add each text's digest, and set ``text`` to null unless another row may share its key."""
    word_index = expr(f"shiftright(key, 6) % {FLAG_WORDS} AS word")
    bit_mask = expr("shiftleft(1L, int(key % 64))")
    bitmap = materialize(
        key_counts.filter("n > 1")
        .groupBy(word_index)
        .agg(bit_or(bit_mask).alias("flags"))
    )
    flagged = bucketed.select("*", word_index, _text_digest()).join(
        broadcast(bitmap), "word", "left"
    )
    return flagged.withColumn(
        "text", when(col("flags").bitwiseAND(bit_mask) != 0, col("text"))
    )


def _partition_by_owner(bucketed: DataFrame, salting: Salting) -> DataFrame:
    """Repartition by bucket ``owner``. Skewed keys are salted across the next partitions and flagged ``is_shared``."""
    n_partitions = get_shuffle_partitions(bucketed.sparkSession)
    owner = expr(
        f"int((shiftright(bucket * {n_partitions}, depth) + _salt) % {n_partitions}) AS owner"
    )
    salted = salting.with_salt_count(salting.spread(bucketed))
    columns = "row_id", "doc_id", "text", "text_sha256", "bucket", "key"
    return salted.select(
        *columns, owner, expr("_n_salts > 1 AS is_shared")
    ).repartitionById(n_partitions, "owner")


def _form_chains(owned: DataFrame) -> DataFrame:
    """Build the collision chains within each partition. Only one row per link of a salted key retains its ``text``."""
    chain_window = Window.partitionBy("key", "owner").orderBy("text")
    same_text_window = chain_window.rangeBetween(Window.currentRow, Window.currentRow)
    ranked = owned.select(
        "*",
        dense_rank().over(chain_window).alias("link"),
        count("*").over(same_text_window).alias("group_size"),
        F.max(struct("row_id", "doc_id")).over(same_text_window).alias("keeper"),
    )
    text_to_compare = expr("if(is_shared AND row_id = keeper.row_id, text, NULL)")
    return ranked.withColumn("text", text_to_compare)


def _merge_salted_chains(chains: DataFrame) -> DataFrame:
    """Merge the partial chains of each salted key across partitions, again comparing texts bytewise."""
    chain_window = Window.partitionBy("key").orderBy("text")
    same_text_window = chain_window.rangeBetween(Window.currentRow, Window.currentRow)
    global_stats = struct(
        dense_rank().over(chain_window).alias("link"),
        F.sum("group_size").over(same_text_window).alias("group_size"),
        F.max("keeper").over(same_text_window).alias("keeper"),
    )
    merged = chains.filter("text IS NOT NULL").select(
        "key", "owner", "link", global_stats.alias("whole")
    )
    salted = chains.filter("is_shared").join(merged, ["key", "owner", "link"])
    unsalted = chains.filter("NOT is_shared").withColumn(
        "whole", struct("link", "group_size", "keeper")
    )
    return unsalted.unionByName(salted).selectExpr(
        *("row_id", "doc_id", "bucket", "key", "whole.link", "text_sha256"),
        *(
            "whole.keeper.doc_id AS keep_id",
            "whole.group_size",
            "row_id = whole.keeper.row_id AS kept",
        ),
    )
