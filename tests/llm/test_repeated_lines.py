import random
from collections import Counter
from os.path import commonprefix

import pytest

from halfstar.llm import queries
from halfstar.llm.corpus import read_documents
from halfstar.llm.prefix_doubling import build_suffix_array
from halfstar.llm.repeated_lines import remove_repeated_lines
from halfstar.sources.tables import create_local_table
from tests.llm.samples import EDGE_CASE_ROWS, documents, split_words
from tests.support import assert_same_rows


def reference_longest_runs(texts):
    """Return the length of each text's longest run of non-blank lines that occurs at least twice in the corpus."""
    lines = [
        tuple(line for line in (text or "").split("\n") if split_words(line))
        for text in texts
    ]
    longest, length, starts = (
        [0] * len(texts),
        0,
        [
            (n, pos)
            for n, doc_lines in enumerate(lines)
            for pos in range(len(doc_lines))
        ],
    )
    while starts:
        length += 1
        runs = {
            (n, pos): lines[n][pos : pos + length]
            for n, pos in starts
            if pos + length <= len(lines[n])
        }
        counts = Counter(runs.values())
        starts = [start for start, run in runs.items() if counts[run] > 1]
        for n, _ in starts:
            longest[n] = length
    return longest


def reference_dedup(rows, min_lines):
    rows, seen = sorted(rows, key=lambda row: (row[0] is not None, row[0])), set()
    for (doc_id, text), longest in zip(
        rows, reference_longest_runs([text for _, text in rows])
    ):
        lines = (text or "").split("\n")
        non_blank, removed = [
            pos for pos, line in enumerate(lines) if split_words(line)
        ], set()
        for start in range(len(non_blank) - min_lines + 1):
            run = tuple(lines[pos] for pos in non_blank[start : start + min_lines])
            if run in seen:
                removed.update(range(start, start + min_lines))
            seen.add(run)
        removed_positions = {
            pos
            for n in removed
            for pos in range(
                non_blank[n], non_blank[n + 1] if n + 1 in removed else non_blank[n] + 1
            )
        }
        deduped_text = "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed_positions
        )
        n_runs = sum(n - 1 not in removed for n in removed)
        yield doc_id, len(non_blank), len(removed), n_runs, longest * (
            longest >= min_lines
        ), deduped_text


def test_suffix_array_is_sorted_with_exact_lcp_values(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        *(rng.choices([5, 5, 5, 9], k=rng.randint(1, 14)) for _ in range(20)),
        [5] * 13,
        [5] * 13,
        [5] * 11 + [7],
    ]
    symbols = [
        (row_id, pos, symbol, len(row) - pos)
        for row_id, row in enumerate(rows)
        for pos, symbol in enumerate(row)
    ]
    suffix_array = build_suffix_array(
        create_local_table(
            spark, symbols, "row_id bigint, position int, symbol bigint, length int"
        )
    )

    entries = suffix_array.entries.orderBy("place").collect()
    suffixes = [
        tuple(rows[entry.earliest.row_id][entry.earliest.position :])
        for entry in entries
    ]
    assert suffixes == sorted(
        {tuple(row[pos:]) for row in rows for pos in range(len(row))}
    )
    assert [entry.lcp for entry in entries] == [
        len(commonprefix(pair)) for pair in zip([(), *suffixes], suffixes)
    ]
    assert [entry.next_lcp for entry in entries] == [
        *(entry.lcp for entry in entries[1:]),
        0,
    ]
    assert sum(entry.n for entry in entries) == len(symbols)
    # A rank has one element per doubling round. A suffix skips rounds whose left half exceeds its longest shared prefix.
    shared_lengths = [
        max(entry.lcp, entry.next_lcp, entry.length * (entry.n > 1), 1)
        for entry in entries
    ]
    assert all(
        2 ** (len(entry.rank) - 2) <= length
        for entry, length in zip(entries, shared_lengths)
    )


@pytest.mark.parametrize("min_lines", [1, 3])
def test_random_runs_and_edge_cases_match_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    common_lines = ["a", "b", "c", "a ", "", " \t"]
    rows = [
        (n, "\n".join(rng.choices([*common_lines, f"only {n}"], k=rng.randrange(16))))
        for n in range(80)
    ]
    long_text = "\n".join(f"line {n}" if n % 1000 else "a\nb\nc" for n in range(30_000))
    rows += [
        (80, "x\n" * 7),
        (81, long_text),
        (82, "p\nq\nr"),
        (82, "p\nq\nr"),
        *EDGE_CASE_ROWS,
    ]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows), min_lines).collect(),
        reference_dedup(rows, min_lines),
    )


def test_query_removes_single_boilerplate_line_and_duplicate_one_line_document(
    spark, tmp_path
):
    rows = [
        (1, "a\nSubscribe now\nb"),
        (2, "c\nSubscribe now\nd"),
        (3, "Just one line"),
        (4, "Just one line"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (1, 3, 0, 0, 1, rows[0][1]),
        (2, 3, 1, 1, 1, "c\nd"),
        (3, 1, 0, 0, 1, rows[2][1]),
        (4, 1, 1, 1, 1, ""),
    ]
    assert_same_rows(queries.line_dedup(spark, str(tmp_path)).collect(), expected)


def test_empty_table_returns_empty_result(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert_same_rows(
        queries.line_dedup(spark, sample_dir).collect(), reference_dedup(rows, 1)
    )
