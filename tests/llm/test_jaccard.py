import random
from bisect import bisect_left
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import cell_search, queries
from halfstar.llm.components import connected_components
from halfstar.llm.divide_skip import InvertedIndex
from halfstar.llm.jaccard import (
    drop_near_duplicates,
    find_duplicate_links,
    find_near_duplicates,
)
from halfstar.sources.tables import create_local_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows

TOKEN_SETS = st.sets(st.integers(0, 15), min_size=1)


def reference_groups(rows, n, threshold):
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    tokenized = [split_words(text, lower=True) for _, text in rows]
    shingles = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in tokenized
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (
            labels[a] != labels[b]
            and shingles[a]
            and len(shingles[a] & shingles[b])
            >= threshold * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (rows[i][0], len(shingles[i]), rows[label][0], label == i)
        for i, label in enumerate(labels)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(TOKEN_SETS, st.booleans()), min_size=1),
    TOKEN_SETS,
    st.integers(1, 8),
    st.sampled_from([0, 1]),
)
def test_divide_skip_returns_exactly_the_candidates_meeting_min_overlap(
    flagged_sets, query, min_overlap, probe_cost
):
    postings = np.array(
        [
            (token, set_id)
            for set_id, (tokens, _) in enumerate(flagged_sets)
            for token in tokens
        ]
    )
    candidate_ids = [
        set_id for set_id, (_, is_candidate) in enumerate(flagged_sets) if is_candidate
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("halfstar.llm.divide_skip.PROBE_COST", probe_cost)
        index = InvertedIndex(postings[:, 0], postings[:, 1], len(flagged_sets))
        skip_targets = [*candidate_ids, len(flagged_sets)]
        actual = list(
            index.search(
                np.array(list(query)),
                min_overlap,
                lambda n: skip_targets[bisect_left(skip_targets, n)],
            )
        )
    overlaps = [
        (set_id, len(flagged_sets[set_id][0] & query)) for set_id in candidate_ids
    ]
    assert actual == [pair for pair in overlaps if pair[1] >= min_overlap]


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    star = [(199, n) for n in range(100, 199)]
    edges_df = create_local_table(
        spark, [*pairwise(path), *star], "row_id bigint, other_id bigint"
    )
    expected = [*((n, 0) for n in range(1, 40)), *((n, 100) for n in range(101, 200))]
    assert_same_rows(connected_components(edges_df).collect(), expected)


def test_thresholds_chains_short_texts_and_edge_cases_match_reference(spark):
    def make_text(start, n_shingles):
        return " ".join(f"w{n}" for n in range(start, start + n_shingles + 3))

    at_threshold = [make_text(0, 20), make_text(0, 17)]
    below_threshold = [make_text(100, 19), make_text(100, 16)]
    chain = [make_text(1000 + 5 * step, 100) for step in (3, 0, 2, 4, 1)]
    short_texts = [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a\0",
        "x " * 50,
        "x " * 4,
    ]
    short_texts += ["abcdefghijklmnopq", "abcdefghijklmnopr"]
    long_texts = [
        generate_text(0, 40_000),
        replace_random_words(generate_text(0, 40_000), 100, 0),
    ]
    rows = [
        *enumerate(
            [*at_threshold, *below_threshold, *chain, *short_texts, *long_texts]
        ),
        *EDGE_CASE_ROWS,
    ]
    groups_df = find_near_duplicates(documents(spark, rows), 4, 0.85)
    assert_same_rows(groups_df.collect(), reference_groups(rows, 4, Fraction(85, 100)))


@pytest.mark.parametrize("n, threshold", [(1, Fraction(2, 3)), (5, Fraction(4, 5))])
def test_blockwise_cell_search_matches_reference(
    spark, as_if_large, monkeypatch, n, threshold
):
    monkeypatch.setattr(cell_search, "BLOCK_SHINGLES", 4 * cell_search.DOCUMENT_WEIGHT)
    rng = random.Random(n)
    variants = [
        replace_random_words(generate_text("family", 70), rng.randrange(4), seed)
        for seed in range(120)
    ]
    sparse = [
        " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(4, 8)))
        for _ in range(200)
    ]
    shared_prefix = [
        f"{generate_text('passage', 60)} {generate_text(seed, seed)}"
        for seed in range(40)
    ]
    rows = list(enumerate(rng.sample(variants + sparse + shared_prefix, 360)))
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), n, threshold).collect(),
        reference_groups(rows, n, threshold),
    )


def test_search_on_templated_documents_scales_near_linearly_and_matches_reference(
    spark, monkeypatch
):
    def fill_template(seed):
        """Fill four template slots at random. Texts that differ in at most one slot are near duplicates."""
        rng = random.Random(seed)
        return (
            " ".join(
                f"{generate_text(slot, 14)} gap{slot}-{rng.randrange(16)}"
                for slot in range(4)
            )
            + " and so on"
        )

    def count_and_search(self, tasks, skips_connected):
        task_counts[-1] += tasks.count()
        return original_search(self, tasks, skips_connected)

    task_counts = []
    original_search = cell_search.CellSearch._search
    monkeypatch.setattr(cell_search.CellSearch, "_search", count_and_search)
    monkeypatch.setattr(cell_search, "BLOCK_SHINGLES", 10 * cell_search.DOCUMENT_WEIGHT)
    for n_documents in (400, 1600):
        task_counts.append(0)
        rows = [(n, fill_template(n)) for n in range(n_documents)]
        assert_same_rows(
            find_near_duplicates(documents(spark, rows)).collect(),
            reference_groups(rows, 5, Fraction(4, 5)),
        )
    assert task_counts[1] < 6 * task_counts[0]


def test_links_all_similar_distinct_sets_and_exact_duplicates_to_first_occurrence(
    spark, monkeypatch
):
    monkeypatch.setattr(cell_search, "BLOCK_SHINGLES", 8 * cell_search.DOCUMENT_WEIGHT)
    rng = random.Random(0)
    sets = [frozenset(rng.sample("abcdefghij", rng.randint(3, 9))) for _ in range(150)]
    first_ids = sorted({sets.index(tokens) for tokens in sets})
    expected = [
        (i, sets.index(tokens), 1.0)
        for i, tokens in enumerate(sets)
        if i not in first_ids
    ]
    expected += [
        (b, a, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(first_ids, 2)
    ]
    links_df = find_duplicate_links(
        documents(spark, [(i, " ".join(tokens)) for i, tokens in enumerate(sets)]),
        1,
        0.75,
    )
    assert_same_rows(links_df.collect(), [link for link in expected if link[2] >= 0.75])


def test_drop_near_duplicates_handles_empty_input(spark):
    df = documents(spark, [])
    deduplicated_df = drop_near_duplicates(df)
    assert (deduplicated_df.columns, deduplicated_df.count()) == (df.columns, 0)


def test_jaccard_components_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.jaccard_components(spark, sample_dir),
        queries.JACCARD_COMPONENTS_SQL,
        sample_dir,
    )
