import random
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm import packing, queries
from halfstar.llm.arrays import concat_ranges
from halfstar.llm.corpus import read_documents
from halfstar.llm.packing import assemble_sequences, pack_documents
from halfstar.llm.round_robin import TokenRuns, Schedule
from halfstar.llm.tokenizing import (
    BatchTokenizer,
    batch_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, session_settings

WHITESPACE = [" ", " ", "  ", "\n", "\t", "\xa0", "\u2003", "\x1c"]
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE,
    "'s",
    "'",
    "a",
    "The",
    "é",
    "1",
    ".",
    "日本",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


def split(ids, offsets):
    return [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])]


def assert_valid_packing(pieces, rows, tokenizer, window):
    """Assert that every token appears in exactly one piece and that the pieces fill the sequences without gaps."""
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    actual, n_packed = Counter(), 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        ids = np.frombuffer(piece.token_bytes, "<u4").tolist()
        assert (piece.sequence_id, piece.offset) == divmod(n_packed, window)
        assert 0 < len(ids) == piece.length <= window - piece.offset
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
        n_packed += piece.length
    assert actual == expected


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(path, tokenizer, texts):
    encoded = batch_tokenizer(Path(path).read_text(encoding="utf-8")).encode(
        pa.array(texts)
    )
    assert split(*encoded) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_batch_encoding_matches_reference_across_characters_and_tokenizers(name):
    texts = [
        f" a{char}b 1{char}2 .{char}! x {char}{char} y"
        for char in map(chr, range(0x2100))
    ]
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoded = BatchTokenizer(reference_tokenizer.to_str()).encode(pa.array(texts))
    assert split(*encoded) == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def reference_round_robin(totals, weights, window):
    """Yield the queue index of each output token, using sequential deficit round robin in exact fractions."""
    remaining = list(totals)
    deficits = [0] * len(totals)
    while any(remaining):
        shares = [weight if n else 0 for weight, n in zip(weights, remaining)]
        shares = (
            shares
            if any(shares)
            else [0 if weight else total for weight, total in zip(weights, totals)]
        )
        for queue, share in enumerate(shares):
            deficits[queue] += Fraction(window * share, sum(shares))
            while deficits[queue] >= 1 and remaining[queue]:
                deficits[queue], remaining[queue] = (
                    deficits[queue] - 1,
                    remaining[queue] - 1,
                )
                yield queue


@pytest.mark.parametrize("seed", range(40))
def test_schedule_matches_sequential_round_robin_from_any_offset(seed):
    rng = random.Random(seed)
    totals = [rng.choice([0, 1, 40, 300]) for _ in range(5)]
    window = rng.choice([Fraction(1, 3), 16])
    weights = [rng.choice([0, Fraction(1, 100), 1, Fraction(5, 2)]) for _ in totals]
    schedule = Schedule.plan(totals, weights, float(window))
    stream = list(reference_round_robin(totals, weights, window))
    for queue in set(stream):
        expected = [
            position
            for position, source_queue in enumerate(stream)
            if source_queue == queue
        ]
        per_token_runs = [
            schedule.place(queue, TokenRuns(*np.array([[offset], [1]])))
            for offset in range(totals[queue])
        ]
        assert [concat_ranges(*runs).item() for runs in per_token_runs] == expected
        assert (
            concat_ranges(
                *schedule.place(queue, TokenRuns(*np.array([[0], [totals[queue]]])))
            ).tolist()
            == expected
        )


def test_schedule_size_is_linear_in_queue_count():
    schedule = Schedule.plan([1000 * n for n in range(1, 5001)], [1] * 5000, 2048)
    assert len(schedule.first_rounds) > 4000 and all(
        array.size <= 5001 for array in vars(schedule).values()
    )


def test_windows_match_source_weights_regardless_of_partitioning(
    spark, as_if_large, path, tokenizer
):
    weights = {"web": 0.6, "books": 0.399, "rare": 0.001}
    rows = [
        (n, generate_text(n, 20 + n % 90), ["web", "books", "rare", "unnamed"][n % 4])
        for n in range(200)
    ]
    pieces = pack_documents(documents(spark, rows), path, weights, window=128).collect()
    assert_valid_packing(pieces, rows, tokenizer, 128)

    windows = defaultdict(Counter)
    for piece in pieces:
        windows[piece.sequence_id][piece.source] += piece.length
    n_before_exhaustion, cumulative = (
        max(n for n, counts in windows.items() if counts["web"]) - 1,
        Counter(),
    )
    assert n_before_exhaustion > 50
    for n in range(n_before_exhaustion):
        cumulative += windows[n]
        assert all(
            abs(windows[n][source] - 128 * weight) <= 2
            for source, weight in weights.items()
        )
        assert all(
            abs(cumulative[source] - 128 * weight * (n + 1)) <= 2
            for source, weight in weights.items()
        )
    assert not cumulative["unnamed"]

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            pack_documents(
                documents(spark, rows[::-1], 1), path, weights, window=128
            ).collect(),
            pieces,
        )


def test_packs_and_assembles_edge_case_rows_with_nested_queue_groups(
    spark, path, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "GROUP_QUEUES", 2)
    rows = [
        *((n, generate_text(n, 30), f"source{n % 5}") for n in range(20)),
        (20, generate_text(0, 30_000), None),
        *EDGE_CASE_ROWS,
    ]
    pieces_df = pack_documents(documents(spark, rows), path)
    pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    assert_valid_packing(pieces, rows, tokenizer, 2048)

    stream = np.frombuffer(
        b"".join(piece.token_bytes for piece in pieces), "<u4"
    ).tolist()
    sequences = assemble_sequences(pieces_df).orderBy("sequence_id").collect()
    assert [token_id for row in sequences for token_id in row.input_ids] == stream + [
        0
    ] * (-len(stream) % 2048)


def test_cumulative_source_shares_stay_proportional_with_many_sources(
    spark, as_if_large, path, tokenizer
):
    rows = [(n, "one" + " more" * (10 + n % 50), f"source{n}") for n in range(1000)]
    rows += [(1000 + n, "one" + " more" * 60, None) for n in range(300)]
    pieces = pack_documents(documents(spark, rows), path).collect()
    assert_valid_packing(pieces, rows, tokenizer, 2048)

    windows, sizes, cumulative = defaultdict(Counter), Counter(), Counter()
    for piece in pieces:
        windows[piece.sequence_id][piece.source] += piece.length
        sizes[piece.source] += piece.length
    quanta = {source: 2048 * size / sizes.total() for source, size in sizes.items()}
    for n in range(len(windows) - 1):
        cumulative += windows[n]
        # A source's error is bounded by its deficit plus one quantum, and by the total deficit in its ancestor groups.
        errors = {
            source: abs(cumulative[source] - (n + 1) * quantum)
            for source, quantum in quanta.items()
        }
        assert all(
            error <= min(2 + quanta[source], 2 * packing.GROUP_QUEUES)
            for source, error in errors.items()
        )


def test_supports_explicit_weights_for_many_sources(spark, path, tokenizer):
    weights = {f"source{n}": 1 + n % 2 for n in range(300)}
    rows = [(n, "one two three", source) for n, source in enumerate(weights)]
    pieces = pack_documents(documents(spark, rows), path, weights, window=450).collect()
    assert_valid_packing(pieces, rows, tokenizer, 450)
    assert {
        piece.source: piece.length for piece in pieces if piece.sequence_id == 0
    } == weights


def test_empty_input_has_no_pieces_and_power_of_two_length_is_not_padded(spark, path):
    empty_df = pack_documents(documents(spark, []), path)
    assert empty_df.count() == assemble_sequences(empty_df).count() == 0
    eos_only_df = pack_documents(documents(spark, [(n, None) for n in range(4)]), path)
    colliding_columns_df = eos_only_df.selectExpr("*", "0 AS pieces", "0 AS n_tokens")
    assert assemble_sequences(colliding_columns_df).first().input_ids == [1, 1, 1, 1]


def test_mixture_packing_query_returns_checksum_per_piece(spark, sample_dir, tokenizer):
    ids = {
        row.doc_id: np.array(
            [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for row in read_documents(spark, sample_dir).collect()
    }
    pieces = queries.mixture_packing(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    assert all(
        piece.ids_crc32 == crc32(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
