"""Training and scoring for a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A *state* is a context of up to ``max_depth`` words. Its parent is the same context without the oldest word, and the
root is the empty context. Each pass over the corpus adds one level to the tree: frequent contexts become candidates,
and a candidate is retained if its next-symbol distribution diverges enough from its parent's, or if any of its
descendants is retained.

The root uses add-one smoothing, ``(c + 1) / (N + V + 1)``, which reserves one count for all unknown words. Every other
state subtracts ``discount`` from each count and redistributes the freed probability mass, its *backoff* weight,
according to its parent's distribution. A symbol is scored in the state matching the longest suffix of its history.

That probability factors into the backoff weights of the states from the root down and the symbol's *gain* in each.
A backoff weight does not depend on the symbol, so it is applied one token early, on the n-gram that forms its state's
context. A token's contribution to the score then depends only on the n-grams ending at that token, and ``ngram_sums``
retrieves it in a single lookup.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count,
    expr,
    get,
    length,
    lit,
    log10,
    size,
)

from halfstar.llm.corpus import with_row_ids, null_to_empty
from halfstar.llm.ngram_sums import sum_ngram_terms
from halfstar.llm.ngrams import (
    END_SYMBOL,
    ROOT,
    count_symbols,
    count_transitions,
    extend_context_key,
)
from halfstar.llm.workspace import run_in_workspace, workspace
from halfstar.sources.tables import create_local_table
from halfstar.storage.scratch import materialize, new_scratch_path
from halfstar.storage.stored import StoredTable, tag_of

# Limits on how many of the most frequent states and transitions are broadcast to every executor. The rest are sharded.
RESIDENT_STATES = 2**17
RESIDENT_TRANSITIONS = 2**18

STATES = (
    "context bigint, symbol bigint, parent bigint, path array<bigint>, depth int, "
    "n bigint, log_backoff double, divergence double"
)


@dataclass(frozen=True)
class TreeParameters:
    """Training hyperparameters. ``min_divergence`` is in nats.

    Count thresholds are absolute: a candidate context needs ``min_context_count`` occurrences and a transition needs
    ``min_transition_count``. The states, transitions and root vocabulary therefore all grow with the corpus.
    """

    max_depth: int = 3
    min_context_count: int = 20
    min_transition_count: int = 2
    min_divergence: float = 0.02
    discount: float = 0.9


@dataclass(frozen=True)
class SuffixTree:
    """A persisted suffix tree model.

    ``states`` has one row per retained ``context``, with its last ``symbol``, ``parent``, ``path`` of contexts from the
    root, ``depth``, count ``n``, ``log_backoff`` and ``divergence``. ``transitions`` has one row per ``context`` and
    ``symbol``, with the context's ``path``, the count ``n``, the smoothed ``probability``, and ``log_gain``, the log
    ratio of that probability to its backoff component. Words and contexts are 64-bit fingerprints. Logs are base 10.
    """

    states: DataFrame
    transitions: DataFrame

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        parameters: TreeParameters = TreeParameters(),
        folder: str | None = None,
    ) -> "SuffixTree":
        """Train on the ``text`` column and save the model to ``folder``, or to a scratch path by default.

        Null or empty text contributes only the end symbol, long texts are not truncated, and duplicate rows are each
        counted. No ranking is involved, so there are no ties to break. Other columns are ignored. Empty input gives a
        root-only tree.
        """
        spark = documents.sparkSession
        folder = folder or new_scratch_path(spark, "tree")
        with workspace(documents) as [documents]:
            states, transitions = _grow_tree(
                documents.select(null_to_empty("text").alias("text")), parameters
            )
            states_table = StoredTable(spark, f"{folder}/states")
            states_table.write(states)
            StoredTable(spark, f"{folder}/transitions").write(
                transitions, states_table.newest_part()
            )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SuffixTree":
        """Load the latest fully written model from ``folder``."""
        transitions_table = StoredTable(spark, f"{folder}/transitions")
        transitions = transitions_table.latest()
        return cls(
            StoredTable(spark, f"{folder}/states").read(
                [tag_of(transitions_table.newest_part())]
            ),
            transitions,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the full text including the end symbol, and ``base_score`` is the same
        using only the root. A final ``mean_depth`` column holds the mean length of the contexts used. Null or empty
        text is scored as just the end symbol. Rows are scored independently, even with a null or duplicate ``doc_id``.
        Other columns are ignored. Empty input gives empty output, and a model trained on no data scores every text 0.
        """

        def compute_scores(documents: DataFrame, *tables: DataFrame) -> DataFrame:
            tree = SuffixTree(*tables)
            root = tree.states.filter("depth = 0").first()
            max_length = tree.states.agg(F.max("depth")).first()[0] + 1
            states = tree.states.filter("depth > 0").selectExpr(
                *("n", "symbol", "slice(path, 2, depth) AS suffixes"),
                *("log_backoff AS term", "false AS at_root", "true AS is_state"),
            )
            transitions = tree.transitions.withColumn(
                "suffixes", _suffix_key_array(max_length)
            ).selectExpr(
                "n",
                "symbol",
                "suffixes",
                "log_gain AS term",
                f"context = {ROOT} AS at_root",
                "false AS is_state",
            )
            # A shared threshold keeps an n-gram's state and transition rows together, and guarantees that the
            # suffixes of a resident n-gram are also resident.
            threshold = max(
                _resident_count_threshold(states, RESIDENT_STATES),
                _resident_count_threshold(transitions, RESIDENT_TRANSITIONS),
            )
            ngrams = states.unionByName(transitions)
            is_resident = col("n") >= threshold
            resident = ngrams.filter(is_resident)
            sharded = ngrams.filter(~is_resident)
            base_score = col("n_tokens") * float(root.log_backoff) + col("base_gain")
            return sum_ngram_terms(
                with_row_ids(documents).drop("row"), resident, sharded, max_length
            ).select(
                "doc_id",
                "n_tokens",
                col("n_known").cast("bigint"),
                lit(int(root.n)).cast("bigint").alias("train_tokens"),
                base_score.alias("base_score"),
                (base_score + col("context_gain")).alias("score"),
                expr("n_steps / n_tokens AS mean_depth"),
            )

        return run_in_workspace(
            compute_scores, documents, self.states, self.transitions
        )


def _grow_tree(
    texts: DataFrame, parameters: TreeParameters
) -> tuple[DataFrame, DataFrame]:
    """Build the tree level by level, prune it, and return the retained states and their transitions."""
    spark = texts.sparkSession
    counts = materialize(count_symbols(texts))
    n_tokens, n_symbols = counts.selectExpr("coalesce(sum(n), 0)", "count(*)").first()
    smoothed_total = n_tokens + n_symbols + 1
    root = create_local_table(
        spark,
        [(ROOT, None, None, [ROOT], 0, n_tokens, -math.log10(smoothed_total), 0.0)],
        STATES,
    )
    root_transitions = counts.selectExpr(
        "*",
        f"(n + 1) / {smoothed_total} AS probability",
        "log10(n + 1) AS log_gain",
        f"array({ROOT}L) AS path",
    )

    is_candidate = (col("n") >= parameters.min_context_count) & (
        col("symbol") != END_SYMBOL
    )
    levels = []
    transitions = root_transitions
    frontier = root_transitions.filter(is_candidate)
    for depth in range(1, parameters.max_depth + 1):
        path = array_prepend(_suffix_key_array(depth), lit(ROOT).cast("bigint"))
        paths = frontier.select(path.alias("path"), "symbol", "n")
        state_exprs = (
            f"path[{depth}] AS context",
            f"path[{depth - 1}] AS parent",
            f"{depth} AS depth",
        )
        candidates = materialize(paths.selectExpr("*", *state_exprs))
        if candidates.isEmpty():
            break
        counts = materialize(
            count_transitions(
                texts, n_tokens, candidates, depth, parameters.min_transition_count
            )
        )
        transitions, level_states = _smooth_and_test(
            counts, candidates, transitions, parameters
        )
        levels.append((level_states, transitions))
        frontier = transitions.filter(is_candidate).join(
            candidates.select("context", "path"), "context"
        )

    state_dfs = [root]
    transition_dfs = [root_transitions]
    ancestors = create_local_table(spark, [], "context bigint, is_ancestor boolean")
    for level_states, transitions in reversed(levels):
        retained = level_states.join(ancestors, "context", "left").filter(
            "diverges OR is_ancestor"
        )
        state_dfs.append(materialize(retained.select(root.columns)))
        transition_dfs.append(
            transitions.join(state_dfs[-1].select("context", "path"), "context")
        )
        ancestors = (
            state_dfs[-1]
            .selectExpr("parent AS context", "true AS is_ancestor")
            .distinct()
        )
    return reduce(DataFrame.unionByName, state_dfs), reduce(
        DataFrame.unionByName, transition_dfs
    )


def _smooth_and_test(
    counts: DataFrame,
    candidates: DataFrame,
    parents: DataFrame,
    parameters: TreeParameters,
) -> tuple[DataFrame, DataFrame]:
    """Return one level's smoothed transitions, and its states flagged by whether each ``diverges`` from its parent.

    A state diverges if its Kullback-Leibler divergence is at least ``min_divergence`` and its total gain over all
    occurrences of the context exceeds one nat per transition (Akaike information criterion).
    """
    totals = counts.groupBy("context").agg(
        F.sum("n").alias("n_taken"), count("*").alias("n_transitions")
    )
    backoff = 1 - (col("n_taken") - parameters.discount * col("n_transitions")) / col(
        "n"
    )
    contexts = materialize(
        candidates.join(totals, "context").withColumn("backoff", backoff)
    )

    context_stats = contexts.selectExpr(
        "context", "parent", "n AS context_count", "backoff"
    )
    parent_probs = parents.selectExpr(
        "context AS parent", "symbol", "probability AS inherited"
    )
    discounted_prob = (col("n") - parameters.discount) / col("context_count")
    log_gain_expr = "log10(probability / (backoff * inherited)) AS log_gain"
    smoothed = materialize(
        counts.join(context_stats.hint("shuffle_hash"), "context")
        .join(parent_probs.hint("shuffle_hash"), ["symbol", "parent"])
        .withColumn("probability", discounted_prob + col("backoff") * col("inherited"))
        .selectExpr("context", "symbol", "n", "inherited", "probability", log_gain_expr)
    )

    kl_terms = smoothed.groupBy("context").agg(
        expr("sum(probability * ln(probability / inherited)) AS own_part"),
        expr("1 - sum(inherited) AS unseen"),
    )
    divergence = expr("own_part + backoff * unseen * ln(backoff)")
    improves_aic = divergence * col("n") > col("n_transitions")
    states = contexts.join(kl_terms, "context").select(
        *candidates.columns,
        log10("backoff").alias("log_backoff"),
        divergence.alias("divergence"),
        ((divergence >= parameters.min_divergence) & improves_aic).alias("diverges"),
    )
    return smoothed.drop("inherited"), states


def _suffix_key_array(max_length: int) -> Column:
    """Return the keys of a transition's n-gram suffixes, from the symbol alone up to its full context.

    The array is unrolled because Spark does not generate code for a step that contains a higher-order function.
    """
    keys = (
        extend_context_key(get("path", depth), col("symbol"))
        for depth in range(max_length)
    )
    return F.slice(array(*keys), 1, size("path"))


def _resident_count_threshold(ngrams: DataFrame, max_resident: int) -> int:
    """Return the smallest power of two such that at most ``max_resident`` rows have a count at or above it."""
    histogram = sorted(
        ngrams.groupBy(length(F.bin("n"))).count().collect(), reverse=True
    )
    running_totals = accumulate(n_rows for _, n_rows in histogram)
    return next(
        (
            2**bits
            for (bits, _), total in zip(histogram, running_totals)
            if total > max_resident
        ),
        1,
    )
