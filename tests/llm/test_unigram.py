import struct
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from halfstar.llm import queries
from halfstar.llm.corpus import read_documents
from halfstar.llm.double_array import DoubleArrayTrie
from halfstar.llm.tokenizing import resolve_tokenizer_path
from halfstar.llm.unigram import UnigramModel, decode_documents, encode_documents
from halfstar.sources.tables import create_local_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import assert_same_rows

FRAGMENTS = [" ", "  ", "\n", "the", "ing", "é", "日", "🦩", "<s>", "\0"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@pytest.fixture(scope="module")
def model():
    return UnigramModel.load(resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def unigram_file(model, tmp_path_factory):
    """Write the pieces and log scores to a unigram model file and load it with both SentencePiece and UnigramModel."""

    def encode_proto_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    source = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    pieces = []
    for piece_id, score in enumerate(model.scores):
        piece_type = (
            2
            if source.is_unknown(piece_id)
            else (
                3
                if source.is_control(piece_id)
                else 6 if source.is_byte(piece_id) else 1
            )
        )
        # Round to multiples of 1/256 so that sums are also exact in float32.
        score_field = b"\x15" + struct.pack("<f", round(score * 256) / 256)
        pieces.append(
            encode_proto_field(
                1,
                encode_proto_field(1, source.id_to_piece(piece_id).encode())
                + score_field
                + bytes([0x18, piece_type]),
            )
        )
    unigram_byte_fallback_spec = encode_proto_field(2, b"\x18\x01\x98\x02\x01")
    preserve_whitespace_spec = encode_proto_field(3, b"\x20\x00")
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(
        b"".join([*pieces, unigram_byte_fallback_spec, preserve_whitespace_spec])
    )
    return SentencePieceProcessor(model_file=str(path)), UnigramModel.load(str(path))


@settings(deadline=None)
@given(
    st.sets(st.text("abé\0", min_size=1, max_size=4).map(str.encode)),
    st.text("abé\0").map(str.encode),
)
def test_trie_finds_every_key_at_every_position(keys, content):
    values = {key: value for value, key in enumerate(keys)}
    starts = np.arange(len(content))
    limits = np.full(len(content), len(content))
    matches = DoubleArrayTrie.build(values).prefixes(
        np.frombuffer(content, np.uint8), starts, limits
    )
    actual = {
        (start, length, value)
        for length, positions, ids in matches
        for start, value in zip(positions, ids)
    }
    assert actual == {
        (pos, len(key), values[key])
        for pos in starts
        for key in keys
        if content.startswith(key, pos)
    }


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS.filter(lambda text: "▁" not in text), min_size=1))
def test_piece_ids_match_sentencepiece(unigram_file, texts):
    reference_model, unigram_model = unigram_file
    texts = [*texts, generate_text(len(texts), 50)]
    ids, offsets = unigram_model.encode(pa.array(texts))
    assert [
        piece_ids.tolist() for piece_ids in np.split(ids, offsets[1:-1])
    ] == reference_model.encode(texts, num_threads=1)
    assert unigram_model.decode(ids, offsets) == texts


def test_edge_case_and_long_texts_round_trip(spark, model):
    rows = [
        (1, " a▁b  ▁"),
        (2, generate_text(0, 50_000)),
        (3, "a" * 140_000),
        (4, "🦩\r\n\0"),
        *EDGE_CASE_ROWS,
    ]
    decoded_df = decode_documents(
        encode_documents(documents(spark, rows), model), model
    )
    assert_same_rows(
        decoded_df.select("doc_id", "text").collect(),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert (
        decode_documents(encode_documents(documents(spark, []), model), model).count()
        == 0
    )


def test_decode_handles_control_unknown_and_invalid_ids(spark, model):
    letter_id = int(model.byte_ids[ord("a")])
    lead_byte_id = int(model.byte_ids[0xC3])
    rows = [
        (1, None),
        (2, [1, letter_id, 2]),
        (3, [letter_id, None, 10**6, -1]),
        (4, [lead_byte_id]),
    ]
    encoded_df = add_colliding_columns(
        create_local_table(spark, rows, "doc_id bigint, piece_ids array<int>")
    )
    decoded_df = decode_documents(encoded_df.selectExpr("*", "'stale' AS text"), model)
    assert [row.text for row in decoded_df.orderBy("doc_id").collect()] == [
        "",
        "a",
        "a ⁇  ⁇  ⁇ ",
        "�",
    ]


def test_words_are_encoded_separately_regardless_of_separator(model, monkeypatch):
    captured_words = []
    original_encode_words = UnigramModel._encode_words
    monkeypatch.setattr(
        UnigramModel,
        "_encode_words",
        lambda *args: captured_words.extend(args[1]) or original_encode_words(*args),
    )
    model.encode(pa.array([generate_text(0, 5000).replace(" ", "\n")]))
    assert max(len(word.as_py()) for word in captured_words) < 20


def test_query_matches_reference_viterbi_and_round_trips_every_document(
    spark, sample_dir, model
):
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    normal_ids = [
        n
        for n in range(len(processor))
        if not (
            processor.is_byte(n) or processor.is_control(n) or processor.is_unknown(n)
        )
    ]
    vocab = {
        processor.id_to_piece(piece_id).replace("▁", " "): piece_id
        for piece_id in normal_ids
    }
    scores = model.scores.tolist()
    max_piece_length = max(map(len, vocab))

    def compute_viterbi_score(text):
        best_scores = [0.0]
        for end in range(1, len(text) + 1):
            starts = [
                start
                for start in range(max(0, end - max_piece_length), end - 1)
                if text[start:end] in vocab
            ]
            best_scores.append(
                max(
                    best_scores[pos]
                    + scores[vocab.get(text[pos:end], model.unknown_id)]
                    for pos in [*starts, end - 1]
                )
            )
        return best_scores[-1]

    # A byte-fallback character is scored once, as unknown. Tied segmentations may differ, so compare scores, not IDs.
    for byte, piece_id in enumerate(model.byte_ids):
        scores[piece_id] = 0.0 if 0x80 <= byte < 0xC0 else scores[model.unknown_id]
    rows = read_documents(spark, sample_dir).collect()
    expected = [
        (
            row.doc_id,
            compute_viterbi_score(f" {row.text}"),
            sha256(row.text.encode()).hexdigest(),
        )
        for row in rows
    ]
    encoded_rows = queries.unigram_pieces(spark, sample_dir).collect()
    actual = [
        (
            row.doc_id,
            sum(scores[piece_id] for piece_id in row.piece_ids),
            row.decoded_sha256,
        )
        for row in encoded_rows
    ]
    assert_same_rows(actual, expected, 1e-12)
