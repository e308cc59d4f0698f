import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from halfstar.llm import key_filter, ngram_sums, ngrams, queries, suffix_tree
from halfstar.llm.corpus import read_documents
from halfstar.llm.suffix_tree import SuffixTree, TreeParameters
from tests.llm.samples import EDGE_CASE_ROWS, documents, split_words
from tests.support import assert_same_rows

END, UNKNOWN = "end of text", "unknown word"


def tokens_of(text):
    return [*split_words(text, lower=True), END]


def reference_tree(texts, parameters):
    """Return the training token count and the full next-token distribution of each retained context."""
    counts = defaultdict(Counter)
    for tokens in map(tokens_of, texts):
        for pos, token in enumerate(tokens):
            for depth in range(min(pos, parameters.max_depth) + 1):
                counts[tuple(tokens[pos - depth : pos])][token] += 1
    n_train_tokens = counts[()].total()
    probs = {
        (): {
            token: (counts[()][token] + 1) / (n_train_tokens + len(counts[()]) + 1)
            for token in [*counts[()], UNKNOWN]
        }
    }
    retained = {()}
    for context in sorted(filter(None, counts), key=len):
        if (total := counts[context].total()) < parameters.min_context_count:
            continue
        frequent = {
            token: c
            for token, c in counts[context].items()
            if c >= parameters.min_transition_count
        }
        discounted_probs = {
            token: (c - parameters.discount) / total for token, c in frequent.items()
        }
        parent_probs, backoff = probs[context[1:]], 1 - sum(discounted_probs.values())
        probs[context] = {
            token: discounted_probs.get(token, 0) + backoff * prob
            for token, prob in parent_probs.items()
        }
        assert sum(probs[context].values()) == pytest.approx(1)
        divergence = sum(
            prob * math.log(prob / parent_probs[token])
            for token, prob in probs[context].items()
        )
        if divergence >= parameters.min_divergence and divergence * total > len(
            discounted_probs
        ):
            retained.update(context[start:] for start in range(len(context)))
    return n_train_tokens, {context: probs[context] for context in retained}


def reference_score(n_train_tokens, tree, doc_id, text):
    tokens = [token if token in tree[()] else UNKNOWN for token in tokens_of(text)]
    histories = [tuple(tokens[max(0, pos - 3) : pos]) for pos in range(len(tokens))]
    states = [
        next(history[start:] for start in range(4) if history[start:] in tree)
        for history in histories
    ]
    base_score = sum(math.log10(tree[()][token]) for token in tokens)
    score = sum(math.log10(tree[state][token]) for state, token in zip(states, tokens))
    return (
        doc_id,
        len(tokens),
        len(tokens) - tokens.count(UNKNOWN),
        n_train_tokens,
        base_score,
        score,
        sum(map(len, states)) / len(tokens),
    )


def generate_markov_text(seed, length):
    """Generate random text in which "a b" is always followed by "c"."""
    rng, words = random.Random(seed), []
    while len(words) < length:
        words.append(
            "c"
            if words[-2:] == ["a", "b"]
            else rng.choice([*"aabbcDdé", f"rare{rng.randrange(400)}"])
        )
    return " ".join(words)


def test_scores_match_reference_for_any_resident_transition_limit(
    spark, as_if_large, monkeypatch, tmp_path
):
    train_rows = [
        *((n, generate_markov_text(n, 5 * n)) for n in range(60)),
        *EDGE_CASE_ROWS,
    ]
    n_train_tokens, expected = reference_tree(
        [text for _, text in train_rows], TreeParameters()
    )
    # A third word of context adds no information, so only a few of the 121 depth-3 contexts survive pruning, by chance.
    assert ("a", "b") in expected and Counter(map(len, expected))[3] < 12

    SuffixTree.train(documents(spark, train_rows), folder=f"{tmp_path}/tree")
    tree = SuffixTree.load(spark, f"{tmp_path}/tree")
    assert Counter(state.depth for state in tree.states.collect()) == Counter(
        map(len, expected)
    )
    rows = [
        *train_rows,
        (100, generate_markov_text(100, 50_000)),
        (101, "a b never seen"),
    ]
    for resident_limit in (0, 12, 10**6):
        monkeypatch.setattr(suffix_tree, "RESIDENT_TRANSITIONS", resident_limit)
        assert_same_rows(
            tree.score(documents(spark, rows)).collect(),
            [reference_score(n_train_tokens, expected, *row) for row in rows],
        )


def test_min_context_count_is_independent_of_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "RESIDENT_STATES", 100)
    n_words, n_copies = 12_000, 20
    text = " ".join(f"w{n}" for n in range(n_words))
    tree = SuffixTree.train(documents(spark, [(n, text) for n in range(n_copies)]))
    assert dict(tree.states.groupBy("depth").count().collect()) == {0: 1, 1: n_words}

    root_prob = (n_copies + 1) / ((n_copies + 1) * (n_words + 1) + 1)
    discounted_prob = (n_copies - 0.9) / n_copies
    scored = tree.score(documents(spark, [(0, text)])).first()
    assert scored.score == pytest.approx(
        math.log10(root_prob)
        + n_words * math.log10(discounted_prob + (1 - discounted_prob) * root_prob)
    )
    assert scored.mean_depth == pytest.approx(n_words / (n_words + 1))


def test_scores_match_reference_with_saturated_filters_and_joined_states(
    spark, monkeypatch
):
    monkeypatch.setattr(
        key_filter.KeyFilter, "of", lambda df, key: key_filter.KeyFilter(np.array([-1]))
    )
    monkeypatch.setattr(suffix_tree, "RESIDENT_TRANSITIONS", 12)
    rows = [
        *((n, generate_markov_text(n, 5 * n)) for n in range(60)),
        *((60 + n, "p x y p q x y q") for n in range(30)),
    ]
    n_train_tokens, expected = reference_tree(
        [text for _, text in rows], TreeParameters()
    )
    assert ("p", "x", "y") in expected

    tree = SuffixTree.train(documents(spark, rows))
    for resident_limit in (0, 8):
        monkeypatch.setattr(suffix_tree, "RESIDENT_STATES", resident_limit)
        assert_same_rows(
            tree.score(documents(spark, rows)).collect(),
            [reference_score(n_train_tokens, expected, *row) for row in rows],
        )


def test_sharded_scoring_handles_skew_with_at_most_one_request_per_token(
    spark, monkeypatch
):
    for name, value in {
        "SHARD_NGRAMS": 2,
        "MIN_SHARDS": 1,
        "LANE_REQUESTS": 300,
    }.items():
        monkeypatch.setattr(ngram_sums, name, value)
    for name, value in {"SHARD_TOKENS": 200, "LISTED_CONTEXTS": 3}.items():
        monkeypatch.setattr(ngrams, name, value)
    monkeypatch.setattr(suffix_tree, "RESIDENT_TRANSITIONS", 12)
    requests_per_shard = Counter()
    original_deliver = ngram_sums.deliver

    def count_and_deliver(packets, *sort_columns):
        for packet in packets.filter("asks = 1").collect():
            requests_per_shard[packet.shard] += len(packet.row_id) // 8
        return original_deliver(packets, *sort_columns)

    monkeypatch.setattr(ngram_sums, "deliver", count_and_deliver)
    train_rows = [
        *((n, generate_markov_text(n, 5 * n)) for n in range(60)),
        *((60 + n, "p x y p q x y q") for n in range(30)),
    ]
    n_train_tokens, expected = reference_tree(
        [text for _, text in train_rows], TreeParameters()
    )
    # Half of the added tokens are the same out-of-vocabulary word, so their lookups all hit one shard.
    rows = [
        *train_rows,
        *(
            (100 + n, generate_markov_text(n, 40).replace(" ", " unseen "))
            for n in range(200)
        ),
    ]
    scores = (
        SuffixTree.train(documents(spark, train_rows))
        .score(documents(spark, rows))
        .collect()
    )
    assert_same_rows(
        scores, [reference_score(n_train_tokens, expected, *row) for row in rows]
    )
    assert requests_per_shard.total() <= sum(row.n_tokens for row in scores)
    assert max(requests_per_shard.values()) < 2 * 300


def test_empty_tables(spark):
    tree = SuffixTree.train(documents(spark, []))
    assert tree.score(documents(spark, [])).count() == 0
    assert_same_rows(
        tree.score(documents(spark, [(1, "two words")])).collect(),
        [(1, 3, 0, 0, 0.0, 0.0, 0.0)],
    )


def test_query_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = {
        row.doc_id: row.text for row in read_documents(spark, sample_dir).collect()
    }
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    n_train_tokens, tree = reference_tree(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], TreeParameters()
    )

    scores = queries.suffix_tree_scores(spark, sample_dir).collect()
    assert {row.doc_id for row in scores if row.held_out} == held_out_ids
    assert_same_rows(
        [(row[0], *row[2:]) for row in scores],
        [reference_score(n_train_tokens, tree, *row) for row in texts.items()],
    )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
