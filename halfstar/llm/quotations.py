"""Reconstruct conversation threads from quoted text, using only built-in functions.

Each message is parsed into its own text and its nested quote levels. These are split into passages, normalised and
hashed, and each quoted passage is joined to its source message. The highest-scoring source becomes the parent.
Following the parent links yields conversations in which every message replies to the previous one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    format_string,
    inline,
    isnull,
    lead,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from halfstar.llm.corpus import null_to_empty
from halfstar.llm.quotes import (
    extract_blocks,
    normalise_block,
    split_message,
    extract_passages,
    strip_quotes,
)
from halfstar.llm.workspace import run_in_workspace
from halfstar.operators.joins import Salting
from halfstar.operators.ordering import add_running_sums
from halfstar.storage.scratch import materialize

# Maximum number of messages per output row. Longer conversations are split into parts.
MESSAGES_PER_PART = 256

# Weight per character of a passage, divided by the number of source messages that contain it.
FULL_WEIGHT = 1000


def build_conversations(
    messages: DataFrame, part_messages: int = MESSAGES_PER_PART
) -> DataFrame:
    """Thread messages into conversations in reply order, with quotes stripped.

    ``messages`` has the columns ``conv_id`` (the topic or mailing list within which quotes are matched), ``turn``
    (posting order), ``role`` and ``text``. A message's parent is the earlier message it quotes at the lowest nesting
    level, with ties broken by the amount quoted and then by recency. A passage with multiple sources is down-weighted
    and attributed to the latest source before the quoting message. If there is a deeper quote level, sources that
    reply to the message quoted there take priority. The first reply to a message continues its conversation. Later
    replies and messages with no matched quote start a new one, so each message belongs to exactly one conversation.

    Each output row is one zero-based ``part`` of a conversation, with ``conv_id``, a ``conversation`` id,
    ``first_turn``, ``reply_to_turn`` (the parent of its first message), ``n_messages`` and ``messages`` (structs of
    ``turn``, ``role`` and ``content``). A quote is stripped, along with any attribution line such as "Kim wrote:", if
    any of it matches an earlier message. Unmatched quotes are kept because they may not be real quotes. Fenced code
    is also kept.

    Null text is treated as empty, text is never truncated, and null roles are preserved. Null ``conv_id`` values form
    one topic, and null turns sort first. Identical rows are deduplicated, and distinct rows with the same turn are
    ordered deterministically. Extra columns are ignored, and empty input returns an empty result.
    """
    key_fields = [
        col("conv_id").cast("bigint").alias("conv_id"),
        col("turn").cast("bigint").alias("turn"),
    ]
    content_hash = xxhash64("role", isnull("role"), null_to_empty("text")).alias(
        "variant"
    )
    message_key = struct(*key_fields, content_hash).alias("message")
    posts = messages.select(message_key, "role", null_to_empty("text").alias("text"))
    positions = run_in_workspace(
        lambda posts: _resolve_reply_chains(run_in_workspace(_link_replies, posts)),
        posts,
    )

    content = strip_quotes(
        split_message(col("text")), coalesce("found_quotes", array())
    )
    threaded_posts = (
        posts.dropDuplicates(["message"])
        .join(positions, "message", "left")
        .withColumns(
            {
                "head": coalesce("head", "message"),
                "position": coalesce("position", lit(0)),
            }
        )
        .withColumn("content", content)
    )
    payload = struct("message.turn", "role", "content").alias("said")
    sorted_posts = sort_array(collect_list(struct("position", "parent", payload)))
    return (
        threaded_posts.groupBy(
            "head", expr(f"position div {part_messages}").alias("part")
        )
        .agg(sorted_posts.alias("posts"))
        .selectExpr(
            *(
                "head.conv_id",
                "md5(string(head)) AS conversation",
                "head.turn AS first_turn",
                "part",
            ),
            *(
                "posts[0].parent.turn AS reply_to_turn",
                "bigint(size(posts)) AS n_messages",
                "posts.said AS messages",
            ),
        )
    )


def format_chats(messages: DataFrame) -> DataFrame:
    """Run ``build_conversations`` and replace ``messages`` with comma-separated ``turns`` and rendered ``chat`` text."""
    conversations = build_conversations(messages)
    turns = array_join("messages.turn", ",", "").alias("turns")
    return conversations.select(
        *conversations.columns[:-1],
        turns,
        render_chat_text(col("messages")).alias("chat"),
    )


def render_chat_text(
    messages: Column, opening: str = "<|%s|>\n", closing: str = "<|end|>\n"
) -> Column:
    """Render ``messages`` as one training text, wrapping each in ``opening`` (formatted with its role) and ``closing``."""

    def render_message(message: Column) -> Column:
        role = coalesce(message["role"], lit("unknown"))
        return concat(format_string(opening, role), message["content"], lit(closing))

    return concat_ws("", transform(messages, render_message))


def _link_replies(posts: DataFrame) -> DataFrame:
    """Return the ``parent`` and matched quote indices (``found_quotes``) of each message that quotes an earlier one."""
    passages = materialize(
        posts.select("message", inline(extract_blocks(split_message(col("text")))))
        .withColumn("block", normalise_block(col("block")))
        .select(
            "message",
            "quote",
            "level",
            explode(extract_passages(col("block"))).alias("normal"),
        )
        .filter("normal <> ''")
        .selectExpr(
            *("message", "quote", "level", "bigint(length(normal)) AS length"),
            "xxhash64(message.conv_id, message.conv_id IS NULL, normal) AS passage",
        )
    )
    source_passages = passages.filter("level = 0").select("passage", "message")
    quoted_passages = _resolve_unique_sources(passages)
    unique_matches = quoted_passages.filter("parent < message").withColumn(
        "weight", col("length") * FULL_WEIGHT
    )
    scores = materialize(
        unique_matches.groupBy("message", "level", "quote", "parent").agg(
            F.sum("weight").alias("weight")
        )
    )

    ambiguous_passages = quoted_passages.filter("parent IS NULL").drop("parent")
    if not ambiguous_passages.isEmpty():
        scores = scores.unionByName(
            _score_ambiguous_sources(ambiguous_passages, source_passages, scores)
        )
    found_quotes = array_distinct(flatten(collect_list("quotes"))).alias("found_quotes")
    return (
        _select_best_parents(scores)
        .groupBy("message")
        .agg(min_by("parent", "level").alias("parent"), found_quotes)
    )


def _resolve_unique_sources(passages: DataFrame) -> DataFrame:
    """Return the quoted passages that have a source message, with ``parent`` set to it, or null if there are several."""
    # Aggregate each field separately, because max over a struct forces a sort-based aggregation.
    key_fields = passages.select("message.*").columns
    source_cols = {
        name: when(col("level") == 0, col("message")[name]) for name in key_fields
    }
    source_cols["identity"] = when(col("level") == 0, xxhash64("message"))
    passage_stats = passages.groupBy("passage").agg(
        count_if(col("level") > 0).alias("n"),
        F.min(source_cols["identity"]).alias("least_identity"),
        *(F.max(value).alias(name) for name, value in source_cols.items()),
    )
    unique_source = when(
        col("identity") == col("least_identity"), struct(*key_fields)
    ).alias("parent")
    sources = materialize(
        passage_stats.filter("n > 0 AND identity IS NOT NULL").select(
            "passage", "n", unique_source
        )
    )
    salting = Salting.of_counts(sources, "passage")
    return materialize(
        salting.join(
            salting.spread(passages.filter("level > 0")), sources.drop("n"), "inner"
        )
    )


def _score_ambiguous_sources(
    quoted_passages: DataFrame, source_passages: DataFrame, unique_scores: DataFrame
) -> DataFrame:
    """Score passages with multiple sources, using a first pass over all links to estimate each source's own parent."""
    sources = materialize(
        source_passages.join(
            quoted_passages.select("passage").distinct(), "passage"
        ).distinct()
    )
    source_counts = materialize(sources.groupBy("passage").count())
    weighted = quoted_passages.join(source_counts, "passage").withColumn(
        "weight", expr(f"length * {FULL_WEIGHT}L div count")
    )
    initial_matches = materialize(
        _asof_join_latest_source(weighted, sources, "passage").filter(
            "parent IS NOT NULL"
        )
    )

    level_window = Window.partitionBy("message").orderBy("level")
    parents = _select_best_parents(
        unique_scores.unionByName(initial_matches.select(unique_scores.columns))
    )
    window_cols = {
        "deeper": lead("parent").over(level_window),
        "is_answered": row_number().over(level_window) == 1,
    }
    parents = materialize(parents.withColumns(window_cols))
    quote_contexts = initial_matches.withColumnRenamed("parent", "guess").join(
        parents.selectExpr("message", "level", "deeper AS answered"),
        ["message", "level"],
    )
    source_contexts = sources.join(
        parents.filter("is_answered").selectExpr("message", "parent AS answered"),
        "message",
    )
    context_key = xxhash64("passage", col("answered").cast("string"))
    matches = _asof_join_latest_source(
        *(
            df.withColumn("context", context_key)
            for df in (quote_contexts, source_contexts)
        ),
        "context",
    )
    return matches.withColumn("parent", coalesce("parent", "guess")).select(
        unique_scores.columns
    )


def _asof_join_latest_source(
    quoted_passages: DataFrame, source_passages: DataFrame, key: str
) -> DataFrame:
    """As-of join each quoted passage to the latest earlier source message with the same key, if any, as ``parent``.

    The inputs are unioned and globally sorted, and a running count of source rows identifies the latest source. The
    sort is range-partitioned and can split within a key, so a hot key is spread across tasks.
    """
    sources = source_passages.select(key, "message", lit(1).alias("writes"))
    combined = quoted_passages.withColumn("writes", lit(0)).unionByName(
        sources, allowMissingColumns=True
    )
    numbered = materialize(
        add_running_sums(
            materialize(combined), [key, "message", "writes"], {"writer": col("writes")}
        )
    )
    parents = numbered.filter("writes = 1").select(
        key, "writer", col("message").alias("parent")
    )
    return (
        numbered.filter("writes = 0")
        .join(parents, [key, "writer"], "left")
        .drop("writer", "writes")
    )


def _select_best_parents(scores: DataFrame) -> DataFrame:
    """Return the highest-scoring ``parent`` and all matched ``quotes`` for each ``message`` and ``level``."""
    aggregations = F.sum("weight").alias("weight"), collect_list("quote").alias(
        "quotes"
    )
    candidates = (
        scores.repartition("message")
        .groupBy("message", "level", "parent")
        .agg(*aggregations)
    )
    return candidates.groupBy("message", "level").agg(
        expr("max(struct(weight, parent)).parent AS parent"),
        flatten(collect_list("quotes")).alias("quotes"),
    )


def _resolve_reply_chains(links: DataFrame) -> DataFrame:
    """Add each link's conversation ``head`` and its ``position`` in the chain, both null if it starts a conversation.

    Pointer jumping doubles the distance covered in each iteration. Conversations do not branch, so there are no hot keys.
    """
    first_replies = links.groupBy("parent").agg(F.min("message").alias("message"))
    chains = materialize(
        first_replies.selectExpr(
            "message", "parent AS head", "1L AS position", "false AS is_final"
        )
    )
    while chains.filter("NOT is_final").count():
        next_hops = chains.selectExpr(
            "message AS head",
            "head AS next",
            "position AS distance",
            "is_final AS arrives",
        )
        updated_chains = (
            chains.filter("NOT is_final")
            .join(next_hops, "head", "left")
            .selectExpr(
                *(
                    "message",
                    "coalesce(next, head) AS head",
                    "position + coalesce(distance, 0) AS position",
                ),
                "coalesce(arrives, true) AS is_final",
            )
        )
        chains = materialize(updated_chains.unionByName(chains.filter("is_final")))
    return links.join(chains.drop("is_final"), "message", "left")
