"""All messages in these tests are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import groupby

from pyspark.sql.functions import col

from halfstar.llm import queries
from halfstar.llm.corpus import CONVERSATIONS_SCHEMA, read_conversations
from halfstar.llm.quotations import build_conversations, render_chat_text
from halfstar.sources.tables import create_local_table
from tests.llm.samples import generate_text, add_colliding_columns
from tests.support import assert_same_rows


def conversations(spark, rows, **options):
    return build_conversations(
        add_colliding_columns(
            create_local_table(spark, rows, CONVERSATIONS_SCHEMA).repartition(3)
        ),
        **options,
    )


def summarize_conversations(df):
    rows = df.collect()
    return [
        (
            row.conv_id,
            row.reply_to_turn,
            [(msg.turn, msg.content) for msg in row.messages],
        )
        for row in rows
    ]


def reference_passages(lines):
    fragments = [*re.split(r"[.!?](?=\s)|\n\W*\n", "\n".join(lines) + "\n"), *lines]
    return {re.sub(r"[\W_]", "", fragment.lower()) for fragment in fragments} - {""}


def reference_runs(text):
    """Split text into alternating runs of unquoted and quoted lines, pairing each line with its quote depth."""
    lines_with_depth, in_code = [], False
    for line in text.split("\n"):
        in_code ^= line.startswith("```")
        lines_with_depth.append(
            (0 if in_code else re.match(r"( *>(?!=))*", line)[0].count(">"), line)
        )
    return [list(run) for _, run in groupby(lines_with_depth, lambda pair: pair[0] > 0)]


def reference_conversations(conv_id, posts):
    runs = [reference_runs(post) for post in posts]
    unquoted = [
        reference_passages(
            [line * (depth == 0) for run in post_runs for depth, line in run]
        )
        for post_runs in runs
    ]
    matches, contents = [[] for _ in posts], []
    for turn, post_runs in enumerate(runs):
        content_lines = []
        for run in post_runs:
            n_prior_matches = len(matches[turn])
            for depth, block in groupby(run, lambda line: line[0]):
                for passage in (
                    reference_passages([line for _, line in block]) if depth else ()
                ):
                    source_turns = [
                        source
                        for source, passages in enumerate(unquoted)
                        if passage in passages
                    ]
                    if earlier_turns := [
                        source for source in source_turns if source < turn
                    ]:
                        matches[turn].append(
                            (
                                depth,
                                earlier_turns,
                                1000 * len(passage) // len(source_turns),
                            )
                        )
            content_lines += [
                line for _, line in run if len(matches[turn]) == n_prior_matches
            ]
        contents.append("\n".join(content_lines).strip("\n"))

    def resolve_sources(turn, choose_source):
        weights = defaultdict(Counter)
        for depth, candidates, weight in sorted(matches[turn]):
            weights[depth][choose_source(turn, depth, candidates)] += weight
        return {
            depth: max(scores, key=lambda source: (scores[source], source))
            for depth, scores in weights.items()
        }

    def choose_by_context(turn, depth, candidates):
        deeper = [
            source
            for other_depth, source in initial_sources[turn].items()
            if other_depth > depth
        ][:1]
        return max(
            [
                source
                for source in candidates
                if deeper and [*initial_sources[source].values()][:1] == deeper
            ]
            or candidates
        )

    initial_sources = [
        resolve_sources(turn, lambda *args: args[-1][-1]) for turn in range(len(posts))
    ]
    threads, messages_by_tail = [], {}
    for turn, content in enumerate(contents):
        parent = next(iter(resolve_sources(turn, choose_by_context).values()), None)
        if parent not in messages_by_tail:
            threads.append((conv_id, parent, []))
        messages_by_tail[turn] = messages_by_tail.pop(parent, threads[-1][-1])
        messages_by_tail[turn].append((turn, content))
    return threads


def make_random_posts(seed):
    """Generate posts that quote all or part of an earlier post, with common phrases, code and quote-like lines."""
    rng, posts = random.Random(seed), []
    common_phrases = [
        "Try again.",
        "Thanks. It works!",
        "Thanks.",
        "```\n>>> print(1)\n> Try again.\n```",
        ">= 5 is the limit",
    ]
    for turn in range(25):
        body = rng.choices(
            [
                *common_phrases,
                f"Note {turn}.",
                f"{generate_text((seed, turn), 6)}\n> lost {turn}",
            ],
            k=rng.randint(1, 2),
        )
        lines = (
            rng.choice(posts[-6:]).split("\n") if posts and rng.random() < 0.85 else []
        )
        quote = [f"> {line}" for line in lines[rng.choice([0, 0, -1, -3]) :]]
        posts.append("\n".join(quote + body if rng.random() < 0.7 else body + quote))
    return posts


def test_random_threads_match_reference(spark):
    topics = {conv_id: make_random_posts(conv_id) for conv_id in range(30)}
    rows = [
        (conv_id, turn, "user", post)
        for conv_id, posts in topics.items()
        for turn, post in enumerate(posts)
    ]
    expected = [
        thread for topic in topics.items() for thread in reference_conversations(*topic)
    ]
    assert_same_rows(summarize_conversations(conversations(spark, rows)), expected)


def test_ambiguous_quote_resolves_by_nested_quote_or_falls_back_to_latest_source(spark):
    opening = [
        "It fails.",
        "> It fails.\nTry again.",
        "> Try again.\nStill broken.",
        "> Still broken.\nTry again.",
    ]
    endings = [
        "> > Still broken.\n> Try again.\nFixed.",
        "> Try again.\nFixed.",
        "> > It fails.\n> Try again.\nNo.",
    ]
    code = "Look:\n````python\n>>> print(1)\n```\n> It fails.\n````\n>= 5 is the limit\n>>> 2\n~~~\n> It fails."
    topics = [*([*opening, ending] for ending in endings), ["It fails.", code]]
    rows = [
        (conv_id, turn, "user", post)
        for conv_id, posts in enumerate(topics)
        for turn, post in enumerate(posts)
    ]
    messages = list(
        enumerate(["It fails.", "Try again.", "Still broken.", "Try again."])
    )
    expected = [(conv_id, None, [*messages, (4, "Fixed.")]) for conv_id in (0, 1)]
    expected += [
        (2, None, messages),
        (2, 1, [(4, "No.")]),
        (3, None, messages[:1]),
        (3, None, [(1, code)]),
    ]
    assert_same_rows(summarize_conversations(conversations(spark, rows)), expected)


def test_groups_interleaved_posts_into_threads_and_strips_quotes(spark):
    posts = [
        "How do I prune a pear tree? It is ten years old.",
        "Does anyone sell seed potatoes\nnear the harbour",
        "On Monday, Kim wrote:\n\n> HOW do I prune\n> a pear tree?\n\nIn late winter.",
        "> near the harbour\r\nTry the market.",
        "Lee wrote:\n> Kim wrote:\n>> How do I prune a pear tree? It is ten years old.\n> In late winter.\nWhy then?",
        "Leave it alone.\n\n  > It is ten years old.",
        "> > Why then?\n> A post that was lost.\nThe sap is down, so 3 > 2.\nShe wrote:\nnothing more",
        "> Said only later.\nToo early.",
        "Said only later.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(posts)]
    rows.append((2, 9, "user", "> In late winter.\nOther topic."))
    final_reply = "The sap is down, so 3 > 2.\nShe wrote:\nnothing more"
    pear_thread = [
        (0, posts[0]),
        (2, "In late winter."),
        (4, "Why then?"),
        (6, final_reply),
    ]
    expected = [
        (1, None, pear_thread),
        (1, None, [(1, posts[1]), (3, "Try the market.")]),
        (1, 0, [(5, "Leave it alone.")]),
        (1, None, [(7, posts[7])]),
        (1, None, [(8, posts[8])]),
        (2, None, [(9, rows[-1][-1])]),
    ]
    assert_same_rows(summarize_conversations(conversations(spark, rows)), expected)


def test_matches_quotes_across_hyphenated_line_breaks_but_not_on_partial_urls(spark):
    posts = [
        "Opening hours\n \nThe greenhouse closes\nat 5.30 on weekdays. Or else see www.garden.example",
        "> The green-\n> house closes at 5.30 on week-\n> days.\nToo early.",
        "> Or else see www.orchard.example\nUnrelated.",
    ]
    expected = [
        (1, None, [(0, posts[0]), (1, "Too early.")]),
        (1, None, [(2, posts[2])]),
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(posts)]
    assert_same_rows(summarize_conversations(conversations(spark, rows)), expected)


def test_splits_long_chain_into_parts_and_sibling_replies_into_branches(
    spark, as_if_large
):
    chain = [
        (1, n, "user", f"> Thanks. Point number {n - 1}.\nThanks. Point number {n}.")
        for n in range(25)
    ]
    star = [
        (2, n, "user", f"> The announcement.\nReply {n}." if n else "The announcement.")
        for n in range(300)
    ]
    result_df = conversations(spark, chain + star, part_messages=10)
    result_df = result_df.select("conv_id", "part", "reply_to_turn", "messages.turn")
    parts = [
        (1, 0, None, [*range(10)]),
        (1, 1, 9, [*range(10, 20)]),
        (1, 2, 19, [*range(20, 25)]),
    ]
    assert_same_rows(
        result_df.collect(),
        [*parts, (2, 0, None, [0, 1]), *((2, 0, 0, [n]) for n in range(2, 300))],
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text(0, 50_000)
    rows = [
        *[(None, None, None, "No ids."), (None, 1, "user", "> No ids.\nFound.")],
        *[
            (1, 0, "user", None),
            (1, 1, "user", "Twice."),
            (1, 1, "user", "Twice."),
            (1, 1, "user", "Same turn."),
        ],
        *[
            (2, 0, "user", "Tie a."),
            (2, 1, "user", "Tie b."),
            (2, 2, "user", "> Tie a. Tie b."),
        ],
        *[
            (3, 0, "user", long_text),
            (3, 1, "user", f"{'> ' * 50_000}{long_text}\nYes."),
        ],
    ]
    result_df = conversations(spark, rows)
    expected = [
        (None, None, [(None, "No ids."), (1, "Found.")]),
        *[
            (1, None, [(0, "")]),
            (1, None, [(1, "Twice.")]),
            (1, None, [(1, "Same turn.")]),
        ],
        *[(2, None, [(0, "Tie a.")]), (2, None, [(1, "Tie b."), (2, "")])],
        (3, None, [(0, long_text), (1, "Yes.")]),
    ]
    assert_same_rows(summarize_conversations(result_df), expected)
    chat = (
        result_df.filter("conv_id IS NULL")
        .select(render_chat_text(col("messages")))
        .first()[0]
    )
    assert chat == "<|unknown|>\nNo ids.<|end|>\n<|user|>\nFound.<|end|>\n"
    assert conversations(spark, []).count() == 0


def test_quotation_threads_query_renders_every_message(spark, sample_dir):
    turns = read_conversations(spark, sample_dir).collect()
    expected = [
        (row.conv_id, str(row.turn), f"<|{row.role}|>\n{row.text}<|end|>\n")
        for row in turns
    ]
    chats_df = queries.quotation_threads(spark, sample_dir)
    assert_same_rows(chats_df.select("conv_id", "turns", "chat").collect(), expected)
