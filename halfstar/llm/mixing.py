"""Weighted source mixing using capped water-filling and seeded sampling.

A word budget is allocated across sources by weight, with each source capped at ``max_epochs`` epochs. The excess from
capped sources is redistributed to the others by weight until no target exceeds its cap. Each document is repeated once
per whole epoch of its source, and the fractional epoch is filled with documents in a seeded random order. This reduces
to comparing each document's hash (``draw``) with a per-source cutoff (``cut``), so the text is never sorted.

Per-source data stays in DataFrames throughout, so the number of sources is unbounded.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from halfstar.llm.corpus import WORD_PATTERN, with_row_ids, source_key
from halfstar.operators.joins import as_counted_table, lookup_join
from halfstar.storage.scratch import materialize
from halfstar.storage.sizes import get_shuffle_partitions

MAX_EPOCHS = 3

# Approximate number of hash ranges per source and partition. Only the range containing the cutoff is sorted.
RANGES_PER_PARTITION = 16


@dataclass(frozen=True)
class Corpus:
    """Documents with precomputed word counts, reusable across any number of mixtures.

    ``sources`` has one row per ``source``, with its ``n_documents`` and its ``source_size`` in words.

    Null or empty texts count as zero words, long texts are never truncated, and null is a valid source. Each row is a
    separate document, including duplicates and rows with a null ``doc_id``. Other columns do not affect the result,
    regardless of their names, and empty input produces empty results.
    """

    rows: DataFrame
    sizes: DataFrame
    sources: DataFrame

    @classmethod
    def measure(cls, documents: DataFrame) -> "Corpus":
        rows = with_row_ids(documents).withColumn(
            "source", col("row.source").cast("string")
        )
        word_count = regexp_count("text", lit(WORD_PATTERN)).cast("bigint")
        sizes = materialize(
            rows.select("row_id", "doc_id", "source", word_count.alias("size"))
        )
        source_aggs = count("*").alias("n_documents"), F.sum("size").alias(
            "source_size"
        )
        return cls(rows, sizes, materialize(sizes.groupBy("source").agg(*source_aggs)))

    def mix(
        self,
        weights: DataFrame,
        budget: float = 1.0,
        max_epochs: float = MAX_EPOCHS,
        seed: int = 0,
    ) -> "Mixture":
        """Allocate ``budget`` times the corpus word count across sources, given a table of ``source`` and ``weight``.

        Weights of duplicate sources are summed, and sources with a missing or null weight are allocated nothing. If the
        budget cannot be met, each source is capped at ``max_epochs``. The result depends on the seed but is independent
        of row order and partitioning.
        """
        if (
            budget < 0
            or max_epochs <= 0
            or not weights.filter("NOT weight BETWEEN 0 AND 1e300").isEmpty()
        ):
            raise ValueError(
                "expected a budget and finite weights that are not negative, and a positive max_epochs"
            )
        source_weights = weights.groupBy(source_key()).agg(
            F.sum(col("weight").cast("double")).alias("weight")
        )
        weighted = (
            self.sources.select("*", source_key())
            .join(source_weights, "source_key", "left")
            .fillna({"weight": 0})
        )
        capped = materialize(
            weighted.withColumn("cap", col("source_size") * float(max_epochs))
        )
        target_words = F.round("target").cast("bigint")
        epochs = _allocate_budget(capped, budget).withColumns(
            {
                "whole_epochs": call_function(
                    "div", target_words, greatest("source_size", lit(1))
                ),
                "remainder": target_words % greatest("source_size", lit(1)),
            }
        )
        cutoffs = _compute_sampling_cutoffs(
            self.sizes.select(source_key(), _draw(seed), "size"),
            epochs.filter("remainder > 0"),
        )
        return Mixture(
            self, materialize(epochs.join(cutoffs, "source_key", "left")), seed
        )


@dataclass(frozen=True)
class Mixture:
    """A sampling ``plan`` with each source's ``weight``, ``target`` word count, ``whole_epochs`` and cutoff ``cut``."""

    corpus: Corpus
    plan: DataFrame
    seed: int

    def repetitions(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``n_copies``.

        Documents are never split, so a source deviates from its target by at most half a document plus half a word.
        """
        return self._with_copies(self.corpus.sizes).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * n_copies AS taken",
            "source",
            "n_copies",
        )

    def documents(self, epoch: str = "epoch") -> DataFrame:
        """Return one row per sampled copy, numbered from 0 in the ``epoch`` column (overwritten if it exists)."""
        sampled = self._with_copies(
            self.corpus.rows.select("row_id", "source", "row")
        ).filter("n_copies > 0")
        exploded = sampled.select(
            "row", expr("explode(sequence(0, n_copies - 1)) AS number")
        )
        return exploded.select(
            col("row").withField(f"`{epoch}`", col("number")).alias("row")
        ).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        plan = as_counted_table(self.plan.drop("source"), "n_documents")
        joined = lookup_join(
            df.select("*", source_key(), _draw(self.seed)), source_key=plan
        )
        return joined.withColumn(
            "n_copies", expr("whole_epochs + if(draw <= cut, 1, 0)")
        )


def _draw(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "row_id"), 1).alias("draw")


def _allocate_budget(sources: DataFrame, budget: float) -> DataFrame:
    """Add each source's ``target``: its ``weight`` times a shared water-filling level, limited to its ``cap``.

    Capping a source can only raise the level for the others, so iteration stops once no new source is capped.
    """
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * level >= col("cap"))
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least("cap", col("weight") * level))
        level = max(level, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _compute_sampling_cutoffs(draws: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each source's ``cut``: the draw at which the cumulative document size is closest to its ``remainder``."""

    def find_boundary_rows(df: DataFrame, order_col: str) -> DataFrame:
        """Return the row per source whose running total first exceeds ``remainder``, and the amount left before it."""
        running_window = (
            Window.partitionBy("source_key")
            .orderBy(order_col, "size")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        remaining = col("remainder") - F.sum("size").over(running_window) + col("size")
        return df.withColumn("remainder", remaining).filter(
            "remainder >= 0 AND remainder < size"
        )

    n_bits = (
        RANGES_PER_PARTITION * get_shuffle_partitions(draws.sparkSession)
    ).bit_length()
    bucketed = draws.withColumn("range", shiftright("draw", 63 - n_bits))
    range_sizes = bucketed.groupBy("source_key", "range").agg(
        F.sum("size").alias("size")
    )
    cutoff_ranges = materialize(
        find_boundary_rows(
            range_sizes.join(sources.select("source_key", "remainder"), "source_key"),
            "range",
        )
    )
    cutoff_docs = find_boundary_rows(
        bucketed.join(cutoff_ranges.drop("size"), ["source_key", "range"]), "draw"
    )
    return cutoff_docs.selectExpr(
        "source_key", "draw - if(2 * remainder < size, 1, 0) AS cut"
    )
