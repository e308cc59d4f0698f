import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from halfstar.llm import queries
from halfstar.llm.corpus import WORD_PATTERN, read_documents
from halfstar.llm.quality import QualityRule, assess_quality, filter_quality
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_same_rows, get_physical_plan

BASE_COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    alphabet = [
        "a",
        "a",
        "a",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "#",
        "é",
        "😀",
    ]
    rows = [(n, "".join(rng.choices(alphabet, k=5 * n))) for n in range(60)]
    rows += [(100 + n, " ".join(rng.choices("ab", k=n))) for n in range(60)]
    rows += [
        (200, "x " * 8),
        (201, "x " * 9),
        (202, generate_text(1, 60_000) + " " + generate_text(1, 500)),
        *EDGE_CASE_ROWS,
    ]
    counts_df = assess_quality(documents(spark, rows)).select(BASE_COUNT_COLUMNS)
    assert_same_rows(counts_df.collect(), [reference_counts(*row) for row in rows])


def test_each_rule_rejects_text_that_violates_it(spark):
    lines = [generate_text(n, 5) for n in range(20)]
    cases = {
        "": generate_text(0, 200),
        "n_words": generate_text(0, 19),
        "mean_word_length": " ".join(f"the {'x' * 30}{n}" for n in range(30)),
        "symbol_ratio": generate_text(0, 100).replace(" ", " | "),
        "stop_word_ratio": " ".join(f"keyword{n}" for n in range(60)),
        "repeat_word_ratio": " ".join([generate_text(0, 30)] * 3),
        "dup_line_ratio": "\nthe end\nthe end\n".join(lines),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}..." for line in lines),
    }
    assessments = (
        assess_quality(documents(spark, list(enumerate(cases.values()))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(",".join(row.failed_rules), row.kept) for row in assessments] == [
        (name, not name) for name in cases
    ]


def test_thresholds_are_inclusive_and_passing_rows_are_unchanged(spark):
    df = documents(spark, [(1, "one two"), (2, "one two three"), *EDGE_CASE_ROWS])
    filtered_df = filter_quality(df, [QualityRule("n_words", low=1, high=2)])
    assert filtered_df.columns == df.columns
    assert_same_rows(
        filtered_df.collect(),
        [row for row in df.collect() if 1 <= len(split_words(row.text)) <= 2],
    )
    assert filter_quality(documents(spark, [])).count() == 0


def test_stop_word_rule_is_skipped_for_language_without_stop_word_list(spark):
    df = documents(spark, [(1, " ".join(f"sana{n}" for n in range(60)))])
    passed = [
        assess_quality(df.withColumn("lang", lit(lang))).first().kept
        for lang in ("fi", "en")
    ]
    assert passed == [True, False]


def test_quality_rules_query_uses_single_projection_and_keeps_clean_documents(
    spark, sample_dir
):
    result_df = queries.quality_rules(spark, sample_dir)
    plan = get_physical_plan(result_df.filter("kept"))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count(f"{WORD_PATTERN}, 0)") == 1

    assessments = {row.doc_id: row for row in result_df.collect()}
    texts = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert_same_rows(
        [row[:6] for row in assessments.values()],
        [reference_counts(*row) for row in texts],
    )
    all_labels = spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
    labels = [row for row in all_labels if not assessments[row.doc_id].base_failed]
    assert all(assessments[row.doc_id].kept for row in labels if row.quality)
    assert sum(
        assessments[row.doc_id].kept == row.quality for row in labels
    ) >= 0.95 * len(labels)
