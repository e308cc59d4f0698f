import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from halfstar.llm import queries
from halfstar.llm.corpus import read_documents
from halfstar.llm.mixing import Corpus
from halfstar.sources.tables import create_local_table
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_same_rows, session_settings


def run_mix(spark, rows, weights, n_partitions=3, **options):
    weights_df = create_local_table(
        spark,
        list(zip(weights, map(float, weights.values()))),
        "source string, weight double",
    )
    return Corpus.measure(documents(spark, rows, n_partitions)).mix(
        weights_df, **options
    )


def reference_targets(sizes, weights, budget=1, max_epochs=3):
    """Allocate the budget by weight in exact fractions, repeatedly redistributing any excess over a source's cap."""
    targets, remaining = dict.fromkeys(sizes, Fraction(0)), Fraction(budget) * sum(
        sizes.values()
    )
    caps = {source: Fraction(max_epochs) * size for source, size in sizes.items()}
    while remaining and (
        eligible := [
            name for name in sizes if weights.get(name) and targets[name] < caps[name]
        ]
    ):
        for source in eligible:
            targets[source] += (
                remaining * weights[source] / sum(weights[name] for name in eligible)
            )
        remaining = sum(max(targets[source] - caps[source], 0) for source in sizes)
        targets = {
            source: min(target, caps[source]) for source, target in targets.items()
        }
    return {source: float(target) for source, target in targets.items()}


def assert_valid_mix(result, rows, weights, **options):
    doc_sizes = [
        (doc_id, len(split_words(text)), source[0] if source else None)
        for doc_id, text, *source in rows
    ]
    source_sizes = Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    targets = reference_targets(source_sizes, weights, **options)
    expected = [
        (doc_id, size, source_sizes[source], targets[source])
        for doc_id, size, source in doc_sizes
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        epochs = target / max(source_sizes[source], 1)
        assert all(
            row.taken == row.size * row.n_copies and abs(row.n_copies - epochs) < 1
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= (max(row.size for row in source_rows) + 1) / 2
        )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"tiny": 2, "small": 10, "large": 88}
    rows = [
        (n, "word " * 10, source) for n, source in enumerate(Counter(sizes).elements())
    ]
    mixture = run_mix(spark, rows, {"tiny": 2, "small": 1, "large": 1})
    # "small" starts at 250 words and only exceeds its cap once the excess from "tiny" is redistributed.
    assert dict(mixture.plan.select("source", "target").collect()) == {
        "tiny": 60,
        "small": 300,
        "large": 640,
    }
    assert Counter(row.source for row in mixture.documents().collect()) == {
        "tiny": 6,
        "small": 30,
        "large": 64,
    }


@pytest.mark.parametrize(
    "options", [{}, {"budget": 0.25, "max_epochs": 1.5}, {"budget": 9}]
)
def test_skewed_sources_match_reference(spark, as_if_large, options):
    rng = random.Random(0)
    sources = ["hot"] * 1000 + [f"s{int(rng.paretovariate(0.3))}" for _ in range(2000)]
    rows = [(n, "w " * rng.randrange(40), source) for n, source in enumerate(sources)]
    weights = {
        source: rng.choice([0, 1, 2, 50]) for source in sorted(set(sources))[5:]
    } | {"hot": 300, "absent": 9}
    assert_valid_mix(
        run_mix(spark, rows, weights, **options).repetitions().collect(),
        rows,
        weights,
        **options,
    )


def test_edge_case_mix_depends_on_seed_but_not_row_order_or_partitioning(spark):
    rows = [
        *((n, generate_text(n, 20), ["", "a"][n % 2]) for n in range(60)),
        (60, generate_text(0, 50_000), "long"),
        *EDGE_CASE_ROWS,
    ]
    rows.append((61, None, "no words"))
    weights = {None: 5, "": 1, "a": 2, "long": 60, "no words": 4}
    options = {"budget": 0.7}
    mixture = run_mix(spark, rows, weights, **options)
    result = mixture.repetitions().collect()
    assert_valid_mix(result, rows, weights, **options)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            run_mix(spark, rows[::-1], weights, 1, **options).repetitions().collect(),
            result,
        )
    assert set(
        run_mix(spark, rows, weights, seed=1, **options).repetitions().collect()
    ) != set(result)

    mixed_df = mixture.documents()
    assert mixed_df.columns == documents(spark, []).columns
    expected = [
        (row.doc_id, row.size, epoch) for row in result for epoch in range(row.n_copies)
    ]
    assert_same_rows(
        [
            (row.doc_id, len(split_words(row.text)), row.epoch)
            for row in mixed_df.collect()
        ],
        expected,
    )


def test_handles_empty_inputs_and_rejects_invalid_weights(spark):
    empty_mixture = run_mix(spark, [], {"a": 1})
    assert empty_mixture.repetitions().count() == empty_mixture.documents().count() == 0
    assert run_mix(spark, [(1, "one word")], {}).repetitions().first().taken == 0
    for weight in (-1, "nan"):
        with pytest.raises(ValueError, match="weights"):
            run_mix(spark, [], {"a": weight})


def test_source_mixing_query_assigns_weights_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    sorted_sources = ["", "Z", "a", "é", "￿", "😀", None]
    rows = [(n, "one two", sorted_sources[n % 7]) for n in range(140)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_valid_mix(
        queries.source_mixing(spark, str(tmp_path)).collect(),
        rows,
        dict(zip(sorted_sources, cycle([5, 2, 1]))),
    )


def test_source_mixing_query_matches_reference(spark, sample_dir):
    rows = (
        read_documents(spark, sample_dir).select("doc_id", "text", "source").collect()
    )
    weights = dict(zip(sorted({row.source for row in rows}), cycle([5, 2, 1])))
    assert_valid_mix(queries.source_mixing(spark, sample_dir).collect(), rows, weights)
