"""Line deduplication: keep only the first occurrence of each repeated run of lines, using only built-in functions.

Each line is mapped to an id, and a suffix array is built over the documents' id sequences. Adjacent entries with a
long enough common prefix form an LCP interval, whose suffixes all start with the same maximal run of lines. The
earliest occurrence is the original. Intervals nest, and the innermost one containing a suffix gives the longest
repeated run starting there. A unique line cannot be part of a repeat, so it just terminates the preceding suffixes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    inline,
    posexplode,
    row_number,
    size,
    split,
    struct,
    transform,
    when,
)

from halfstar.llm.corpus import WORD_PATTERN, bind_once, with_row_ids
from halfstar.llm.lcp_intervals import find_maximal_repeats
from halfstar.llm.prefix_doubling import (
    SuffixArray,
    build_suffix_array,
    assign_ordered_ids,
)
from halfstar.llm.spans import map_gaps, merge_spans, total_length, with_spans
from halfstar.llm.workspace import run_in_workspace
from halfstar.operators.joins import Salting
from halfstar.operators.ordering import add_running_sums
from halfstar.storage.scratch import materialize

MIN_LINES = 1


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = MIN_LINES
) -> DataFrame:
    """Remove duplicate runs of lines from each document.

    Returns ``doc_id``, ``n_lines``, ``n_removed`` (lines removed), ``n_runs`` (runs removed), ``longest_run`` and the
    deduplicated ``text`` for each row.

    A line is removed if it belongs to a run of at least ``min_lines`` lines that also starts earlier, in a previous
    document or in the same one, even if the two overlap. Lines are split on line feeds and compared by 128 bits of
    their SHA-256. Lines with no words are not counted, do not break a run, and are removed only from inside one.
    ``longest_run`` is the line count of the document's longest run that also starts elsewhere, earlier or later, or 0
    if that is below ``min_lines``. It distinguishes a copied document from one assembled from boilerplate.

    Null text is treated as empty, and text is never truncated. Rows with a null or duplicate ``doc_id`` are treated as
    ordinary documents, with nulls sorted first, so the second of two identical rows is a duplicate. Extra columns are
    ignored, and empty input returns an empty result.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    docs_with_ids = with_row_ids(documents)

    def find_duplicate_spans(df: DataFrame) -> DataFrame:
        repeats = materialize(
            _find_repeat_spans(
                build_suffix_array(_assign_line_ids(df, min_lines)), min_lines
            )
        )
        longest_runs = repeats.groupBy("row_id").agg(
            F.max("longest_run").alias("longest_run")
        )
        return longest_runs.join(
            merge_spans(repeats.filter("is_later")), "row_id", "left"
        )

    docs_with_spans = with_spans(
        docs_with_ids, run_in_workspace(find_duplicate_spans, docs_with_ids)
    )
    deduplicated_cols = inline(
        transform(array(split("text", "\n")), _remove_line_spans)
    )
    return docs_with_spans.select(
        "doc_id", "spans", "longest_run", deduplicated_cols
    ).select(
        "doc_id",
        "n_lines",
        total_length(col("spans")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_runs"),
        expr("coalesce(longest_run, 0L) AS longest_run"),
        "text",
    )


def find_repeated_runs(documents: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Return one row per maximal repeated run of lines.

    Each row has the ``doc_id`` and ``start`` of one occurrence, plus ``n_lines``, ``n_copies`` and ``first_line``.

    A run is maximal if extending it by one line at either end would reduce its number of occurrences. A footer is
    therefore reported once rather than line by line, and a longer variant found in only some documents gets its own
    row. Occurrences may overlap, and ``start`` is a zero-based index into the lines that contain a word. Lines, nulls,
    long texts, duplicate rows, extra columns and empty input are handled as in ``remove_repeated_lines``.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    docs_with_ids = with_row_ids(documents)

    def collect_runs_by_row(df: DataFrame) -> DataFrame:
        """Collect each row's runs. A line represents at most two runs, so the arrays are bounded by document size."""
        run = expr(
            "struct(bigint(position) AS start, bigint(depth) AS n_lines, n_copies)"
        )
        repeats = find_maximal_repeats(
            materialize(_assign_line_ids(df, min_lines)), min_lines
        )
        return repeats.groupBy("row_id").agg(collect_list(run).alias("runs"))

    def with_first_lines(lines: Column) -> Column:
        return transform(
            "runs",
            lambda run: run.withField(
                "first_line", get(lines, run["start"].cast("int"))
            ),
        )

    docs_with_runs = docs_with_ids.join(
        run_in_workspace(collect_runs_by_row, docs_with_ids).hint("shuffle_hash"),
        "row_id",
    )
    return docs_with_runs.select(
        "doc_id", inline(bind_once(_non_blank_lines(), with_first_lines))
    )


def _non_blank_lines() -> Column:
    return F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))


def _assign_line_ids(documents: DataFrame, min_lines: int) -> DataFrame:
    """Assign an id (``symbol``) to each line in a run of at least ``min_lines`` consecutive non-unique lines."""
    lines = documents.select(
        "row_id", posexplode(_non_blank_lines()).alias("position", "line")
    )
    lines = materialize(
        lines.selectExpr(
            "row_id", "position", "unhex(left(sha2(line, 256), 32)) AS digest"
        )
    )
    line_ids = assign_ordered_ids(
        lines.groupBy("digest").agg(count("*").alias("n")).filter("n > 1"),
        "digest",
        "symbol",
    )
    salting = Salting.of_counts(line_ids, "digest")
    repeated_lines = salting.join(salting.spread(lines), line_ids.drop("n"), "inner")

    doc_window = Window.partitionBy("row_id").orderBy("position")
    run_window = Window.partitionBy("row_id", "stretch")
    return (
        repeated_lines.withColumn(
            "stretch", col("position") - row_number().over(doc_window)
        )
        .withColumns(
            {
                "n_lines": count("*").over(run_window),
                "last": F.max("position").over(run_window),
            }
        )
        .filter(col("n_lines") >= min_lines)
        .selectExpr("row_id", "position", "symbol", "last - position + 1 AS length")
    )


def _find_repeat_spans(suffix_array: SuffixArray, min_lines: int) -> DataFrame:
    """For each suffix in an LCP interval, return the outermost interval's span and the innermost's ``longest_run``."""
    is_interval_start = col("lcp") < min_lines
    entries = suffix_array.entries.filter(col("length") >= min_lines)
    entries = materialize(
        add_running_sums(entries, ["place"], {"run": is_interval_start.cast("int")})
    )
    runs = entries.groupBy("run").agg(
        F.min(when(is_interval_start, col("length")).otherwise(col("lcp"))).alias(
            "n_lines"
        ),
        F.min("earliest").alias("original"),
        F.sum("n").alias("n_copies"),
    )
    longest_run_expr = "greatest(lcp, next_lcp, if(n > 1, length, 0)) AS longest_run"
    runs_by_rank = entries.selectExpr("run", "rank", longest_run_expr).join(
        materialize(runs.filter("n_copies > 1")), "run"
    )
    return (
        suffix_array.suffixes.join(runs_by_rank, "rank")
        .withColumn("is_later", expr("struct(row_id, position) > original"))
        .selectExpr(
            "row_id",
            "position AS start",
            "position + n_lines AS end",
            "is_later",
            "longest_run",
        )
    )


def _remove_line_spans(lines: Column) -> Column:
    """Return the count of lines containing a word and the text with ``spans`` removed. Spans index only those lines."""

    def remove_spans(non_blank_indices: Column) -> Column:
        def to_absolute_span(span: Column) -> Column:
            start = get(non_blank_indices, span["start"])
            end = get(non_blank_indices, span["end"] - 1) + 1
            return struct(start.alias("start"), end.alias("end"))

        removed_spans = transform("spans", to_absolute_span)
        retained_slices = map_gaps(
            removed_spans,
            size(lines),
            lambda start, end: F.slice(lines, start + 1, end - start),
        )
        text = concat_ws("\n", flatten(retained_slices))
        return struct(
            size(non_blank_indices).cast("bigint").alias("n_lines"), text.alias("text")
        )

    return bind_once(
        array_compact(
            transform(lines, lambda line, index: when(line.rlike(WORD_PATTERN), index))
        ),
        remove_spans,
    )
