import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import lexical_search, queries
from halfstar.llm.corpus import BENCHMARK_SCHEMA
from halfstar.llm.lexical_search import TERM, Bm25, search
from halfstar.llm.presence_masks import Segment
from halfstar.sources.tables import create_local_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import assert_matches_sql, assert_same_rows


def items(spark, rows):
    return add_colliding_columns(create_local_table(spark, rows, BENCHMARK_SCHEMA))


def reference_search(rows, query_rows, k=10, k1=8, b=75):
    def count_terms(text):
        return Counter(re.findall(TERM, (text or "").encode().lower().decode()))

    term_freqs = [
        (doc_id, count_terms(text)) for doc_id, text in rows if count_terms(text)
    ]
    n = len(term_freqs)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * n + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }

    def score(query, tf):
        length_norm = 100 - b + b * tf.total() * n // total_terms
        return sum(
            query[t] * idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
            for t in query.keys() & tf.keys()
        )

    for item_id, query in (
        (item_id, count_terms(text)) for item_id, text in query_rows
    ):
        ranked = sorted(
            (-score(query, tf), doc_id is not None, doc_id) for doc_id, tf in term_freqs
        )
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        )


def make_random_impacts(seed, n_terms, n_documents):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, 5, (n_terms, n_documents)) * (
        rng.random((n_terms, n_documents)) < rng.random()
    )
    impacts[:, 0] += 1
    return impacts, Segment(*np.nonzero(impacts), impacts[impacts > 0], n_documents)


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 999), st.integers(1, 70), st.integers(1, 200), st.integers(1, 60))
def test_returns_one_group_per_mask_whose_upper_bound_meets_threshold(
    seed, n_terms, n_documents, threshold
):
    impacts, segment = make_random_impacts(seed, n_terms, n_documents)
    max_impacts = impacts.max(axis=1)
    docs_by_mask = defaultdict(list)
    for document, mask in enumerate(impacts.T > 0):
        docs_by_mask[tuple(mask)].append(document)
    expected = sorted(
        (max_impacts[list(mask)].sum(), docs) for mask, docs in docs_by_mask.items()
    )

    groups = segment.group_by_mask(np.arange(n_terms), max_impacts, threshold)
    actual = [
        (upper_bound, sorted(groups.documents(i, i + 1)))
        for i, upper_bound in enumerate(groups.maximum)
    ]
    assert sorted(actual) == [group for group in expected if group[0] >= threshold]
    assert list(groups.maximum) == sorted(groups.maximum, reverse=True)


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 999),
    st.integers(1, 12),
    st.integers(1, 300),
    st.lists(st.integers(1, 40), min_size=1),
)
def test_segment_search_returns_all_top_k_candidates(
    seed, n_terms, n_documents, top_scores
):
    impacts, segment = make_random_impacts(seed, n_terms, n_documents)
    query_tf = 1 + np.arange(n_terms + 1) % 3
    scores = query_tf[:-1] @ impacts
    threshold = sorted([*top_scores, *scores])[-len(top_scores)]
    actual = segment.search(np.arange(n_terms + 1), query_tf, np.sort(top_scores))
    assert sorted(zip(*actual)) == [
        (document, score) for document, score in enumerate(scores) if score >= threshold
    ]


def test_masks_below_top_k_threshold_are_pruned_before_scoring(monkeypatch):
    impacts = np.array(
        [np.full(5000, 1), np.arange(5000) % 2, 100 * (np.arange(5000) % 500 == 0)]
    )
    segment = Segment(*np.nonzero(impacts), impacts[impacts > 0], 5000)
    scored_docs = []
    original_score = segment._score
    monkeypatch.setattr(
        segment,
        "_score",
        lambda *args: scored_docs.extend(args[-1]) or original_score(*args),
    )
    hits, _ = segment.search(np.arange(3), np.ones(3, int), np.ones(1, int))
    assert list(hits) == scored_docs == list(range(0, 5000, 500))


def test_separators_casing_ties_long_texts_and_edge_cases_match_reference(spark):
    texts = [
        "Été, ÉTÉ_été",
        "a-b\x7fc\x00d",
        "日本語 x 42",
        "K K",
        "?!",
        generate_text(0, 60_000),
        *["tie a"] * 14,
    ]
    rows = [*enumerate(texts), (None, "tie a"), *EDGE_CASE_ROWS]
    search_queries = [
        "été",
        "Été Été b",
        "d 42 k",
        "日本語",
        "tie",
        "no id twice",
        "absent",
        "...",
        generate_text(0, 20_000),
    ]
    search_queries = [*enumerate(search_queries), *EDGE_CASE_ROWS]
    assert_same_rows(
        search(documents(spark, rows), items(spark, search_queries)).collect(),
        reference_search(rows, search_queries),
    )


def test_search_across_many_segments_and_blocks_matches_reference(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 400)
    rng = random.Random(0)
    ids = rng.sample(range(10**6), 24_000)
    rows = [
        (n, "the hot text" if n % 3 == 0 else generate_text(n, rng.randrange(12)))
        for n in ids
    ]
    query_rows = [(0, "hot"), *((n, generate_text(n, 10)) for n in range(1, 12))]
    result_df = search(
        documents(spark, rows, 2), items(spark, query_rows), 3, Bm25(k1=12, b=100)
    )
    assert_same_rows(
        result_df.collect(), reference_search(rows, query_rows, 3, 12, 100)
    )


@pytest.mark.parametrize(
    "rows, asked", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_returns_no_results_without_documents_queries_or_terms(spark, rows, asked):
    result_df = search(documents(spark, rows), items(spark, asked))
    assert (result_df.columns, result_df.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    assert (
        search(
            documents(spark, [(n, "all") for n in range(600)]),
            items(spark, [(1, "all")]),
        ).count()
        == 0
    )


def test_ranked_search_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.ranked_search(spark, sample_dir), queries.RANKED_SEARCH_SQL, sample_dir
    )
