import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import queries, repeated_spans
from halfstar.llm.arrays import lengths_to_offsets, find_group_offsets
from halfstar.llm.bucket_refinement import find_shared_prefix_buckets
from halfstar.llm.corpus import read_documents
from halfstar.llm.repeated_spans import find_repeated_spans, remove_repeated_spans
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows


def reference_dedup(rows, width):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - width + 1):
            if content[start : start + width] in seen:
                removal_mask[start : start + width] = b"x" * width
            seen.add(content[start : start + width])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        yield doc_id, len(content), spans, removal_mask.count(b"x"), kept_bytes


def assert_matches_reference(spark, rows, width):
    result_rows = find_repeated_spans(documents(spark, rows), width).collect()
    actual = [
        (*row[:2], [*map(tuple, row.spans)], row.n_removed, bytes(row.kept_bytes))
        for row in result_rows
    ]
    assert_same_rows(actual, reference_dedup(rows, width))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aaaab\0é", min_size=1, max_size=60).map(str.encode), min_size=1),
    st.integers(1, 30),
)
def test_bucket_refinement_sorts_suffixes_with_shared_prefix(texts, depth):
    offsets = lengths_to_offsets([len(text) for text in texts])
    expected = defaultdict(list)
    for offset, text in zip(offsets, texts):
        for start in range(len(text) - depth + 1):
            expected[text[start : start + depth]].append(offset + start)
    suffixes, buckets = find_shared_prefix_buckets(
        np.frombuffer(b"".join(texts), np.uint8), offsets, depth
    )
    groups = [
        sorted(group)
        for group in np.split(suffixes, find_group_offsets(buckets)[1:-1])
        if len(group)
    ]
    assert groups == [
        starts for _, starts in sorted(expected.items()) if len(starts) > 1
    ]


def test_injected_duplicates_and_edge_cases_match_brute_force(spark):
    passage = generate_text("passage", 60)
    ascii_text = generate_text("edge", 60).encode("ascii", "ignore").decode()
    texts = [
        *(
            f"{generate_text(n, 30)} {passage} {generate_text(-n, 30)}"
            for n in range(1, 4)
        ),
        *(
            f"<{ascii_text[:100]}>",
            f"[{ascii_text[:100]}]",
            f"({ascii_text[:99]})",
            ascii_text[:50],
            ascii_text[50:100],
        ),
        *("z" * 100, "y" * 101, "ab" * 400, "w" * 200_000),
        *(
            generate_text("long", 30_000),
            replace_random_words(generate_text("long", 30_000), 300, 0),
        ),
    ]
    assert_matches_reference(
        spark,
        [
            *enumerate(texts),
            *[(50, generate_text(5, 40))] * 2,
            (None, passage),
            *EDGE_CASE_ROWS,
        ],
        100,
    )


@pytest.mark.parametrize("width", [3, 24])
def test_partitioned_bucket_refinement_finds_all_duplicates(
    spark, as_if_large, monkeypatch, width
):
    monkeypatch.setattr(repeated_spans, "PART_BYTES", 80 * width)
    monkeypatch.setattr(repeated_spans, "CHUNK_WINDOWS", 50)
    rng = random.Random(width)

    def generate_noise():
        return "".join(rng.choices("abcdé", k=rng.randrange(40)))

    rows = [
        (n, f"{generate_noise()}a notice that is on every page{generate_noise()}")
        for n in range(-100, 100)
    ]
    assert_matches_reference(spark, rows, width)


def test_removal_preserves_valid_utf8_and_leaves_clean_rows_unchanged(spark):
    shared_span = "0123456789"
    df = documents(
        spark,
        [
            (1, f"é{shared_span}é"),
            (2, f"a ũ{shared_span}è b"),
            (3, f" {shared_span}\n"),
            *EDGE_CASE_ROWS,
        ],
    )
    cleaned_df = remove_repeated_spans(df, 10)
    assert cleaned_df.dtypes == df.dtypes
    remaining_rows = [row for row in df.collect() if row.doc_id != 3]
    expected = [
        (2, "a  b", None, None, 4, *row[5:]) if row.doc_id == 2 else row
        for row in remaining_rows
    ]
    assert_same_rows(cleaned_df.collect(), expected)
    assert remove_repeated_spans(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    reference_rows = reference_dedup(
        read_documents(spark, sample_dir).select("doc_id", "text").collect(), 100
    )
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, spans, n_removed, kept_bytes in reference_rows
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, sample_dir).collect(), expected)
