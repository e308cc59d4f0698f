from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from halfstar.llm import hash_index, queries
from halfstar.llm.hash_index import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.support import assert_matches_sql, assert_same_rows

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]

# Hot key: a third of the rows share the same text, in lower or upper case.
SKEWED_ROWS = [
    (n, ["hot", "HOT"][n % 2] if n % 3 == 0 else f"text {n % 700}") for n in range(1500)
]


def reference_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    return [
        (doc_id, ids[-1], len(ids), position == len(ids), sha256(text).hexdigest())
        for text, ids in ids_by_text.items()
        for position, doc_id in enumerate(ids, 1)
    ]


def test_deduplication_ignores_only_ascii_case(spark):
    texts = [
        "Été",
        "ÉTé",
        "été",
        "a b",
        "a  b",
        "a b ",
        "A B",
        "K",
        "K",
        "x" * 2_000_000,
        "X" * 2_000_000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows)).collect(), reference_dedup(rows)
    )


@pytest.mark.parametrize("key_bits", [3, 62])
def test_hash_collisions_and_hot_keys_are_resolved_by_byte_comparison(
    spark, as_if_large, key_bits
):
    entries = HashIndex.build(documents(spark, SKEWED_ROWS), key_bits=key_bits).entries
    assert_same_rows(
        entries.select(RESULT_COLUMNS).collect(), reference_dedup(SKEWED_ROWS)
    )
    links = entries.select("key", "link", "text_sha256").distinct().collect()
    assert (
        len({link[:2] for link in links})
        == len({link[2] for link in links})
        == len(links)
    )


def test_directory_doubles_until_no_bucket_overflows_and_supports_lookups(
    spark, tmp_path
):
    HashIndex.build(documents(spark, SKEWED_ROWS), f"{tmp_path}/index", capacity=8)
    index = HashIndex.load(spark, f"{tmp_path}/index")
    slots = index.directory.collect()
    assert sorted(slot.slot for slot in slots) == list(range(2 ** slots[0].depth))
    slots_per_bucket = Counter(slot.bucket for slot in slots)
    assert all(
        slots_per_bucket[slot.bucket] == 2 ** (slot.depth - slot.local_depth)
        for slot in slots
    )
    assert len(set(slots_per_bucket.values())) > 1
    assert (
        max(
            Counter(
                row.bucket for row in index.entries.filter("kept").collect()
            ).values()
        )
        <= 8
    )

    result = index.find(documents(spark, [(1, "Hot"), (2, "new"), (3, None)]))
    assert_same_rows(
        result.collect(), [(1, True, 1497), (2, False, None), (3, False, None)]
    )


def test_only_duplicate_texts_are_shuffled_and_lookup_reads_only_its_bucket(
    spark, as_if_large, monkeypatch, tmp_path
):
    shuffled_texts = Counter()
    original_form_chains = hash_index._form_chains

    def spy_form_chains(df):
        shuffled_texts.update(row.text for row in df.collect())
        return original_form_chains(df)

    monkeypatch.setattr(hash_index, "_form_chains", spy_form_chains)
    index = HashIndex.build(documents(spark, SKEWED_ROWS), f"{tmp_path}/index")
    text_counts = Counter(text.lower() for _, text in SKEWED_ROWS)
    assert shuffled_texts == Counter(
        text if text_counts[text] > 1 else None for text in text_counts.elements()
    )

    # Deliberately corrupt the data in all other files, leaving only their Parquet footers readable.
    target_entry = index.entries.filter("doc_id = 1").first()
    files = list(tmp_path.glob("index/entries/*/*.parquet"))
    other_files = [
        path
        for path in files
        if target_entry.bucket not in pq.read_table(path)["bucket"].to_pylist()
    ]
    assert len(other_files) == len(files) - 1 > 0
    for path in other_files:
        content = path.read_bytes()
        footer_size = pq.read_metadata(path).serialized_size + 8
        path.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])
    assert_same_rows(
        index.find(documents(spark, [SKEWED_ROWS[1]])).collect(),
        [(1, True, target_entry.keep_id)],
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.collect(),
        {tuple(row) for row in docs.collect() if row.doc_id != 901},
    )
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_exact_dedup_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, sample_dir), queries.EXACT_DEDUP_SQL, sample_dir
    )
