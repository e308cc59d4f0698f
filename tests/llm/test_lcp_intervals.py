import random
from collections import Counter, defaultdict

import pytest

from halfstar.llm.lcp_intervals import lcp_intervals
from halfstar.llm.repeated_lines import find_repeated_runs
from halfstar.sources.tables import create_local_table
from tests.llm.samples import EDGE_CASE_ROWS, documents, split_words
from tests.support import assert_same_rows


def get_lines_with_words(text):
    return tuple(line for line in (text or "").split("\n") if split_words(line))


def reference_lcp_intervals(lcps):
    """Yield the interval around each nonzero LCP value, extending both ways until a smaller value is reached."""
    for i, depth in enumerate(lcps):
        if depth:
            start = max(j for j in range(i) if lcps[j] < depth)
            end = min(
                (j for j in range(i, len(lcps)) if lcps[j] < depth), default=len(lcps)
            )
            yield start + 1, end, depth


def reference_maximal_runs(texts, min_lines):
    """Yield each left- and right-maximal repeated run with its count, extending repeats one line at a time."""
    lines = [
        (("start", n), *get_lines_with_words(text), ("end", n))
        for n, text in enumerate(texts)
    ]
    length, starts = 0, [
        (n, i) for n, doc_lines in enumerate(lines) for i in range(len(doc_lines))
    ]
    while starts:
        length, occurrences = length + 1, defaultdict(list)
        for n, i in starts:
            occurrences[lines[n][i : i + length]].append((n, i))
        repeated = {
            run: positions
            for run, positions in occurrences.items()
            if len(positions) > 1
        }
        for run, positions in repeated.items():
            if length >= min_lines and all(
                len({lines[n][i + offset] for n, i in positions}) > 1
                for offset in (-1, length)
            ):
                yield run, len(positions)
        starts = [start for positions in repeated.values() for start in positions]


def test_finds_wide_and_deeply_nested_intervals_across_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("halfstar.llm.lcp_intervals.BLOCK_SIZE", 8)
    lcps = [
        0,
        *random.Random(0).choices(range(6), k=200),
        *range(1, 150),
        *[2] * 900,
        *range(90, 0, -1),
    ]
    rows = [
        (rank, *lcp_pair, 1, 200)
        for rank, lcp_pair in enumerate(zip(lcps, [*lcps[1:], 0]), 1)
    ]
    entries_df = create_local_table(
        spark, rows, "place bigint, lcp int, next_lcp int, n bigint, length int"
    )
    intervals = lcp_intervals(entries_df).collect()
    assert_same_rows([row[:3] for row in intervals], set(reference_lcp_intervals(lcps)))
    assert all(row.first_place <= row.place <= row.last_place for row in intervals)
    assert len({row.place for row in intervals}) == len(intervals)


@pytest.mark.parametrize("min_lines", [1, 3])
def test_maximal_runs_match_reference_on_random_and_edge_case_rows(spark, min_lines):
    rng = random.Random(min_lines)
    rows = [
        (
            n,
            "\n".join(
                rng.choices(["a", "b", "a ", "", f"only {n}"], k=rng.randrange(14))
            ),
        )
        for n in range(80)
    ]
    long_text = "\n".join(f"line {n}" if n % 1000 else "a\nb\nc" for n in range(20_000))
    rows += [
        (80, "x\n" * 7),
        (81, long_text),
        (82, "p\nq\nr"),
        (82, "p\nq\nr"),
        (83, "no id"),
        *EDGE_CASE_ROWS,
    ]
    lines = {doc_id: get_lines_with_words(text) for doc_id, text in rows}

    actual = find_repeated_runs(documents(spark, rows), min_lines).collect()
    runs = [
        (lines[row.doc_id][row.start : row.start + row.n_lines], row.n_copies)
        for row in actual
    ]
    assert Counter(runs) == Counter(
        reference_maximal_runs([text for _, text in rows], min_lines)
    )
    assert [row.first_line for row in actual] == [run[0] for run, _ in runs]
    assert {
        (("x",) * 3, 5),
        (("x",) * 6, 2),
        (("p", "q", "r"), 2),
        (("a", "b", "c"), 20),
    } <= set(runs)


def test_empty_input_returns_no_runs(spark):
    assert find_repeated_runs(documents(spark, [])).count() == 0
