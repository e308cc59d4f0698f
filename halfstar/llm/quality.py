"""Rule-based quality filtering: a table of thresholds compiled into a single projection of built-in functions.

There is no shuffle and no Python runs on the executors. The default thresholds follow heuristics like those
described by Rae et al., "Scaling Language Models" (2021).
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from string import whitespace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from halfstar.llm.corpus import WORD_PATTERN, bind_once, null_to_empty

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"
ELLIPSES = ("...", "…")

# Word n-gram size used to detect repetition. Must be a power of two.
REPEAT_WINDOW = 8

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que pour est dans qui par au sur pas avec".split(),
    "es": "de la que el en y los se las del un por con no una su para al es lo".split(),
}

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


class QualityRule(NamedTuple):
    """Inclusive ``low`` and ``high`` bounds on a count or ratio, applied to texts with at least ``min_words`` words."""

    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


DEFAULT_RULES = (
    QualityRule("n_words", low=20),
    QualityRule("mean_word_length", low=3, high=10),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("stop_word_ratio", low=0.04, min_words=50),
    QualityRule("repeat_word_ratio", high=0.3),
    QualityRule("dup_line_ratio", high=0.5),
    QualityRule("bullet_line_ratio", high=0.9),
    QualityRule("ellipsis_line_ratio", high=0.5),
)


def assess_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Evaluate the quality rules and return ``doc_id``, the text counts, ``failed_rules`` and ``kept`` for each row.

    ``failed_rules`` lists the measures of the violated rules, and ``kept`` is true if there are none.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_stop_words``, ``n_repeat_words`` (words covered by
    a repeated 8-gram) and ``n_lines`` (lines containing a word). Among those lines, ``n_dup_lines`` counts duplicates
    of an earlier line, ``n_bullet_lines`` bullet points and ``n_ellipsis_lines`` lines ending in an ellipsis.

    Null text is treated as empty. A measure passes if it is exactly on a threshold or is null, as happens for a ratio
    with a zero denominator or for stop words when ``lang`` names a language with no stop word list. Rows are evaluated
    independently with no length limit, so null ids, duplicate rows and extra columns have no effect. Empty input
    returns an empty result.
    """
    return _apply_rules(documents, rules, stop_words).select(
        "row.doc_id", "counts.*", "failed_rules", "kept"
    )


def filter_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns."""
    return _apply_rules(documents, rules, stop_words).filter("kept").select("row.*")


def _apply_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule],
    stop_words: Mapping[str, Sequence[str]],
) -> DataFrame:
    language = col("lang") if "lang" in documents.columns else lit(None).cast("string")

    def evaluate_rules(counts: Column) -> Column:
        failures = array(
            *(when(_violates_rule(rule, counts), rule.measure) for rule in rules)
        ).cast("array<string>")
        return struct(
            counts.alias("counts"), array_compact(failures).alias("failed_rules")
        )

    # Use a generator so the projection is evaluated only once, regardless of downstream selects and filters.
    assessment = inline(
        transform(
            array(_compute_text_counts(null_to_empty("text"), language, stop_words)),
            evaluate_rules,
        )
    )
    return documents.select(struct("*").alias("row"), assessment).withColumn(
        "kept", size("failed_rules") == 0
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        value = try_divide(*(counts[name] for name in RATIOS[rule.measure]))
    else:
        value = counts[rule.measure]
    return (counts["n_words"] >= rule.min_words) & (
        (value < lit(rule.low)) | (value > lit(rule.high))
    )


def _compute_text_counts(
    text: Column, language: Column, stop_words: Mapping[str, Sequence[str]]
) -> Column:
    # Texts can mix languages, so match against the union of all stop word lists.
    all_stop_words = sorted(
        {
            form
            for words in stop_words.values()
            for word in words
            for form in (word, word.capitalize())
        }
    )
    has_stop_list = language.isNull() | language.isin(list(stop_words))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_stop_words": when(
                has_stop_list,
                size(F.filter(words, lambda word: word.isin(all_stop_words))),
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        all_words,
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(whitespace))
    return reduce(or_, map(trimmed.endswith, ELLIPSES))


def _window_hashes(hashes: Column, width: int = 1) -> Column:
    """Combine hashes of ``width``-word n-grams into ``REPEAT_WINDOW``-word hashes, doubling the width at each step."""
    if width == REPEAT_WINDOW:
        return hashes

    def double_width(ngram_hashes: Column) -> Column:
        halves = (
            F.slice(ngram_hashes, start, size(ngram_hashes) - width)
            for start in (1, width + 1)
        )
        return zip_with(
            *halves, lambda left, right: left.bitwiseXOR(shiftleft(right, width))
        )

    return _window_hashes(bind_once(hashes, double_width), 2 * width)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, found by sorting. The sort is skipped if all hashes are distinct."""
    n_ngrams = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), n_ngrams)

    def ngram_at(start: Column) -> Column:
        return concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def has_equal_neighbour(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, index - 1)["words"],
                get(sorted_ngrams, index + 1)["words"],
            )

        return sort_array(F.filter(sorted_ngrams, has_equal_neighbour)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        deltas = transform(
            repeat_starts, lambda start, index: start - get(repeat_starts, index - 1)
        )
        return aggregate(
            deltas, lit(0), lambda acc, delta: acc + least(delta, lit(REPEAT_WINDOW))
        )

    hashes = _window_hashes(transform(words, lambda word: xxhash64(word)))
    ngrams = transform(
        starts,
        lambda start: struct(ngram_at(start).alias("words"), start.alias("start")),
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            bind_once(
                bind_once(sort_array(ngrams), find_repeat_starts), count_covered_words
            )
        )
    )
