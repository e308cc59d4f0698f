"""Extract the main text of web pages using wrappers induced from all pages of each host.

1. Parse every page once. Its texts are materialized, and only its layout is passed downstream.
2. Align each host's layouts in small groups and merge the groups' wrappers in rounds. Grouping and merge order depend
   only on the layouts, so no task processes a whole large host and wrappers do not depend on input partitioning.
3. Assign every leaf a position (``place``) in the wrapper, and count the pages that show each text at each position.
4. Select each layout's article from these counts. Only the selected leaf indices are joined back to the texts.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    expr,
    length,
    lit,
    lower,
    make_valid_utf8,
    md5,
    nullif,
    regexp_extract,
    sort_array,
    unhex,
)

from halfstar.llm.batches import map_rows
from halfstar.llm.corpus import null_to_empty
from halfstar.llm.layouts import fingerprint, get_leaves, build_outline, parse_layout
from halfstar.llm.main_region import LeafEvidence, select_article_leaves
from halfstar.llm.workspace import run_in_workspace, workspace
from halfstar.llm.wrappers import Slot
from halfstar.operators.joins import as_counted_table, lookup_join
from halfstar.storage.scratch import materialize, new_scratch_path
from halfstar.storage.stored import StoredTable, tag_of

HOST = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"

# Approximate number of layouts or wrappers merged in one step.
GROUP_SIZE = 64

GROUP = ["host", "group"]
PARSED = "page_id bigint, url string, host string, layout string, texts array<string>, unmarked array<int>"
TREES = "host string, group bigint, n_groups bigint, n_pages bigint, wrapper string"
PLACED = "host string, key binary, page bigint, leaves array<struct<place bigint, text bigint, n_chars bigint>>"


class Wrappers(NamedTuple):
    """Per-host extraction models, which can be persisted and reused for later pages from the same hosts.

    ``trees`` has each ``host`` with ``n_pages`` and its ``wrapper`` as JSON. ``places`` has the ``LeafEvidence``
    statistics for each ``place``, and ``template`` has those for each constant ``filling`` (a place and text pair).
    """

    trees: DataFrame
    places: DataFrame
    template: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Wrappers":
        """Load the latest completely written wrappers from ``folder``."""
        *other_tables, last_table = (
            StoredTable(spark, f"{folder}/{name}") for name in cls._fields
        )
        latest_df = last_table.latest()
        return cls(
            *(table.latest(tag_of(last_table.newest_part())) for table in other_tables),
            latest_df,
        )


def induce_wrappers(pages: DataFrame, folder: str | None = None) -> Wrappers:
    """Induce wrappers from all pages whose URL has a host, and write them to ``folder`` or a scratch path.

    Input rows are handled as in ``extract_articles``. Empty input produces no wrappers.
    """
    spark = pages.sparkSession
    folder = folder or new_scratch_path(spark, "wrappers")
    tag = uuid4().hex
    with workspace(pages) as [pages]:
        wrappers, _ = _induce_from_layouts(
            _deduplicate_layouts(_parse_pages(pages).filter("host IS NOT NULL"))
        )
        for name, df in wrappers._asdict().items():
            StoredTable(spark, f"{folder}/{name}").write(df, tag)
    return Wrappers.load(spark, folder)


def extract_articles(pages: DataFrame, wrappers: Wrappers | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for every row.

    Wrappers are induced from ``pages`` unless provided. The text excludes the host's template, all scripts and styles,
    and anything marked up as a menu, header, footer, sidebar, notice, advert, form or comment. A class or id never
    removes inline text or the article itself, and is ignored if the host's pages show that their content is nested
    under it. Blocks are joined with single spaces in document order.

    Null HTML is treated as empty, and a page without an article yields empty text. Pages are parsed in full regardless
    of length or depth, malformed markup is repaired roughly as in a browser, and character references outside the
    Unicode range become U+FFFD. If a page's URL is null or has no host, or its host has no other page, only its own
    markup and text are used; ties between regions with equal text go to the first. Duplicate pages never cause their
    article to be classified as template text. Null and duplicate ids pass through, other columns are ignored, and empty
    input yields an empty result.
    """
    parsed = run_in_workspace(_parse_pages, pages)

    def select_leaves(parsed: DataFrame) -> DataFrame:
        layouts = _deduplicate_layouts(parsed)
        model, leaves = (
            _induce_from_layouts(layouts)
            if wrappers is None
            else (wrappers, _align_leaves(layouts, wrappers.trees))
        )
        with_evidence = layouts.join(_collect_evidence(leaves, model), "key").select(
            "key", "layout", "evidence"
        )
        return map_rows(
            with_evidence, _select_article_leaves, "key binary, chosen array<int>"
        )

    with_selection = lookup_join(
        parsed.withColumn("key", _layout_key()),
        key=run_in_workspace(select_leaves, parsed),
    )
    text = expr(
        "concat_ws(' ', transform(coalesce(chosen, unmarked), leaf -> texts[leaf])) AS text"
    )
    return with_selection.select("page_id", "url", text).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    host = nullif(lower(regexp_extract("url", HOST, 1)), lit("")).alias("host")
    html = make_valid_utf8(null_to_empty("html")).alias("html")
    rows = pages.select(
        col("page_id").cast("bigint"), col("url").cast("string"), host, html
    )
    return map_rows(rows, _outline_pages, PARSED)


def _layout_key() -> Column:
    return unhex(md5(concat_ws(" ", "host", "layout")))


def _deduplicate_layouts(parsed: DataFrame) -> DataFrame:
    """Return each distinct ``host`` and ``layout`` with its ``key``, ``n_pages`` and ``group`` (one of ``n_groups``)."""
    layouts = materialize(
        parsed.groupBy("host", "layout").agg(count("*").alias("n_pages"))
    )
    hosts = layouts.groupBy("host").agg(
        count("*").alias("n"), ceil(count("*") / GROUP_SIZE).alias("n_groups")
    )
    keyed = lookup_join(layouts, host=as_counted_table(materialize(hosts))).withColumn(
        "key", _layout_key()
    )
    return materialize(
        keyed.withColumn(
            "group", expr("coalesce(pmod(xxhash64(key), n_groups), xxhash64(key))")
        )
    )


def _induce_from_layouts(layouts: DataFrame) -> tuple[Wrappers, DataFrame]:
    """Return the induced wrappers and the aligned leaves they were learned from."""
    trees = _merge_trees(layouts.filter("host IS NOT NULL"))
    leaves = _align_leaves(layouts, trees)
    places = leaves.groupBy("site", "place").agg(
        *(count("*").alias("n"), F.sum("n_chars").alias("n_chars")),
        *(
            count_distinct("page").alias("n_pages"),
            count_distinct("filling").alias("n_texts"),
        ),
    )
    places = materialize(
        places.withColumn("rotates", expr("2 * n_texts <= n_pages")).withColumn(
            "content", expr("if(rotates OR n_pages = 1, 0, n_chars div n * n_texts)")
        )
    )
    site_totals = materialize(
        places.groupBy("site").agg(F.sum("content").alias("site_content"))
    )
    place_stats = places.join(site_totals, "site").selectExpr(
        "place",
        "n",
        "n_chars / n AS weight",
        "content / greatest(site_content, 1) AS share",
        "rotates",
    )
    n_showing = count_distinct("page").alias("n_showing")
    text_counts = leaves.groupBy("place", "filling").agg(
        count("*").alias("n"), n_showing
    )
    recurring = materialize(text_counts.filter("n_showing > 1")).join(
        places.drop("n"), "place"
    )
    template = recurring.filter("rotates OR 2 * (n_showing - 1) >= n_pages").select(
        "filling", "n", "n_showing"
    )
    return Wrappers(trees, materialize(place_stats), materialize(template)), leaves


def _merge_trees(layouts: DataFrame) -> DataFrame:
    pending = layouts.selectExpr(*GROUP, "n_groups", "n_pages", "key AS turn", "layout")
    finished = []
    while True:
        merged = materialize(
            map_rows(
                pending.repartition(*GROUP).sortWithinPartitions(*GROUP, "turn"),
                _merge_wrappers,
                TREES,
            )
        )
        finished.append(
            merged.filter("n_groups = 1").select("host", "n_pages", "wrapper")
        )
        pending = merged.filter("n_groups > 1").selectExpr(
            *(
                "host",
                f"group div {GROUP_SIZE} AS group",
                f"ceil(n_groups / {GROUP_SIZE}) AS n_groups",
            ),
            *("n_pages", "group AS turn", "wrapper"),
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, finished)


def _align_leaves(layouts: DataFrame, trees: DataFrame) -> DataFrame:
    """Return one row per leaf, keyed by layout ``key`` and leaf ``number``. A page without a host is its own ``site``.

    Each wrapper is replicated once per group of its host, where it sorts before the layouts.
    """
    group_wrappers = (
        layouts.select(GROUP).distinct().join(trees, "host").select(*GROUP, "wrapper")
    )
    combined = group_wrappers.unionByName(
        layouts.select(*GROUP, "key", "layout"), allowMissingColumns=True
    )
    aligned = map_rows(
        combined.repartition(*GROUP).sortWithinPartitions(*GROUP, "key"),
        _align_layouts,
        PLACED,
    )
    leaves = aligned.selectExpr(
        "key",
        "page",
        "xxhash64(coalesce(host, hex(key))) AS site",
        "posexplode(leaves)",
    )
    return materialize(
        leaves.selectExpr(
            *("key", "pos AS number", "site", "page", "col.n_chars"),
            *(
                "xxhash64(site, col.place) AS place",
                "xxhash64(site, col.place, col.text) AS filling",
            ),
        )
    )


def _collect_evidence(leaves: DataFrame, wrappers: Wrappers) -> DataFrame:
    """Collect each ``key``'s ``evidence`` in leaf order. A leaf at an unseen place is weighted by its own length."""
    enriched = lookup_join(
        leaves,
        place=as_counted_table(wrappers.places),
        filling=as_counted_table(wrappers.template),
    )
    evidence = expr(
        "struct(number, coalesce(weight, n_chars) AS weight, coalesce(share, 0) AS share, "
        "coalesce(rotates, false) AS rotates, coalesce(n_showing, 0) AS n_showing)"
    )
    return enriched.groupBy("key").agg(
        sort_array(collect_list(evidence)).alias("evidence")
    )


def _outline_pages(pages: Iterable[dict]) -> Iterator[dict]:
    for page in pages:
        yield build_outline(page.pop("html"))._asdict() | page


def _merge_wrappers(rows: Iterable[dict]) -> Iterator[dict]:
    def parse_tree(row: dict) -> Slot:
        return (
            Slot.from_json(row["wrapper"])
            if "wrapper" in row
            else Slot.of_page(parse_layout(row["layout"])[0])
        )

    for _, group_rows in groupby(rows, itemgetter(*GROUP)):
        group_rows = list(group_rows)
        wrapper = reduce(Slot.absorb, map(parse_tree, group_rows), Slot("body"))
        yield group_rows[0] | {
            "n_pages": sum(row["n_pages"] for row in group_rows),
            "wrapper": wrapper.to_json(),
        }


def _align_layouts(rows: Iterable[dict]) -> Iterator[dict]:
    for _, group_rows in groupby(rows, itemgetter(*GROUP)):
        wrapper = Slot("body")
        for row in group_rows:
            if row["wrapper"]:
                wrapper = Slot.from_json(row["wrapper"])
                continue
            nodes = parse_layout(row["layout"])
            places, leaves = wrapper.places(nodes), get_leaves(nodes)
            leaf_records = [(places[leaf], leaf.value, leaf.n_chars) for leaf in leaves]
            yield {
                "host": row["host"],
                "key": row["key"],
                "page": fingerprint(leaves),
                "leaves": leaf_records,
            }


def _select_article_leaves(rows: Iterable[dict]) -> Iterator[dict]:
    """Yield each layout's article leaf indices, skipping layouts whose article is exactly their unmarked leaves."""
    for row in rows:
        nodes = parse_layout(row["layout"])
        leaves, get_fields = get_leaves(nodes), itemgetter(*LeafEvidence._fields)
        selected = select_article_leaves(
            nodes,
            {
                leaf: LeafEvidence(*get_fields(stats))
                for leaf, stats in zip(leaves, row["evidence"])
            },
        )
        if selected != {leaf for leaf in leaves if not leaf.under_mark}:
            yield {
                "key": row["key"],
                "chosen": [
                    index for index, leaf in enumerate(leaves) if leaf in selected
                ],
            }
