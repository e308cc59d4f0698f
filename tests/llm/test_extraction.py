"""Tests for article extraction. All pages are synthetic, and some contain deliberately malformed HTML."""

import re
from html import unescape
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import extraction, queries
from halfstar.llm.corpus import PAGES_SCHEMA, read_pages
from halfstar.llm.extraction import Wrappers, extract_articles, induce_wrappers
from halfstar.llm.layouts import get_leaves, build_outline, parse_layout
from halfstar.llm.main_region import LeafEvidence, select_article_leaves
from halfstar.llm.wrappers import MAX_SLOTS, Slot, match_trees
from halfstar.sources.tables import create_local_table
from tests.llm.samples import generate_text, add_colliding_columns
from tests.support import assert_same_rows, session_settings

HTML_FRAGMENTS = "<div> </div> <p> </p> <a> </a> <li> <td> <tr> <h1> <article> <nav> </b> < x y".split()
HTML_FRAGMENTS += ["<header>", "<form>", "<svg>", "</svg>", "<p class=ad>"]
TAGS = st.sampled_from(["div", "section"])
HTML_TREES = st.recursive(
    st.sampled_from(["", "x", "y"]),
    lambda children: st.lists(
        st.builds("<{0}>{1}</{0}>".format, TAGS, children), max_size=4
    ).map("".join),
)

# Pages that are the only page on their host, as (html, expected text) pairs.
STANDALONE_PAGES = {
    "inline": (
        "<p>a <b>b</b>c<br>d\n\te</p><P>f&amp;amp;&#233;&nbsp;&lt;p&gt; 1 < 2",
        "a bc d e f&amp;é <p> 1 < 2",
    ),
    "raw": (
        '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">y<script>open',
        "y",
    ),
    "furniture": (
        "<nav>menu</nav><div class='ad-slot'>buy</div><p>text<aside>more</aside><footer>legal",
        "text",
    ),
    "article": (
        "<article><header><h1>a</h1>by X</header><p>b<form>join</form><p hidden>no<p>c</article>out",
        "a b c",
    ),
    "comments": (
        "<main><article><p>short</article><div id=comments><article>a longer remark</article></div>",
        "short",
    ),
    "wrapped": (
        "<form><div class='with-sidebar'><h1>Head</h1><p>all of the page</div></form>",
        "Head all of the page",
    ),
    "lists": (
        "<article><p>a<ul><li>b<li class=promo>x<li>c</ul><table><tr><td>d<td>e</table></article>",
        "a b c d e",
    ),
    "deep": ("<div>" * 5000 + "deep" + "</div>" * 4000 + "<p>er", "deep er"),
    "wide": ("<article>" + "<div>wide</div>" * 20_000, " ".join(["wide"] * 20_000)),
    "links": ("<div><a href=1>only</a> <a href=2>links</a></div>", ""),
    "deep-marks": (
        "<div>" * 5000
        + "<nav>Home About</nav><article>Story.</article><div id=comments>First!</div><footer>Legal",
        "Story.",
    ),
    "topic": (
        '<article class="post tag-cookies"><h2>Baking</h2><p>Use butter.</article>',
        "Baking Use butter.",
    ),
    "named-article": (
        '<article class="sponsored"><h2>Tea</h2><p>Drink it.<p class=ad>Buy</article>',
        "Tea Drink it.",
    ),
    "named-remark": (
        "<article>Story.</article><article class=comment>A much longer remark.</article>",
        "Story.",
    ),
    "sections": (
        '<article><h2 class="section-header">One</h2><section id="related-work">Two</section>'
        "<div class=section-header>Three</div><div class=relatedPosts>x</div><div class=acme-comments>y</div>",
        "One Two Three",
    ),
    "named-inline": (
        'It closed at <span class="share-price">41 euros</span> <i class=ad>today</i>.',
        "It closed at 41 euros today.",
    ),
    "muted-inline": (
        "<p>Un<span hidden>x</span>bro<svg><text>y</text></svg>ken<button><div>z</button>",
        "Unbroken",
    ),
    "lead": (
        "<article><header><h2>Title</h2><p>Lead.</p></header><p>Body.</article>",
        "Title Lead. Body.",
    ),
    "linked-cells": (
        "<article>See<table><td><a>one</a></table><div><a>two</a></div><div><a>Home</a> <a>Up</a></div></article>",
        "See one two",
    ),
    "references": (
        f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000}; &#{'0' * 20};",
        "� A � �",
    ),
    "teaser": (
        "<article><h1>T</h1>Story.</article><aside><article><h1>Next</h1>A far longer teaser.",
        "T Story.",
    ),
    "headed-sidebar": (
        "<div><h1>T</h1>Story.</div><div class=sidebar><h1>About</h1>Most of the page.",
        "T Story.",
    ),
    "headed-remark": (
        "<article>Story.<section id=comments><article><h1>Re</h1>A longer remark.",
        "Story.",
    ),
    "named-frame": (
        "<form><div class=content-sidebar><article><h2>T</h2>Story.</article><p class=ad>x",
        "T Story.",
    ),
    "open-header": (
        "<header><h1>Site</h1><nav>menu</nav><article><h1>T</h1>Story.</article>",
        "T Story.",
    ),
    "custom": (
        "<article>A <x-price>1</x-price><x-list class=comments><p>remark</x-list><p>B</article>",
        "A 1 B",
    ),
    "bare-header": ("<article><header>Title</header><p>Body.</article>", "Title Body."),
    "no-article": (
        f"<div class=sidebar>{generate_text(0, 100)}</div><div class=cookie-banner>Accept</div>",
        "",
    ),
}

# Unlabeled comments and teasers also vary between pages, but are outside the article.
ARTICLE_LAYOUTS = {
    "blocks": "<div class=a><h1>{title}</h1><p>{lead}<p>{body}</div><div class=b>{remarks}</div>",
    "main": "<main><div class=a><h1>{title}</h1><p>{lead}<p>{body}</div><div class=b>{remarks}</div></main>",
    "parts": "<div class=a><h1>{title}</h1><div class=b>{lead}</div><div class=c>{body}</div></div><div>{teaser}</div>",
    "paragraphs": "<div class=a><h1>{title}</h1><div>{lead}</div><div>{body}</div></div><div class=b>{teaser}</div>",
    "table": "<table><tr><td>{teaser}<td><h1>{title}</h1>{lead}<br>{body}<td>{remarks}</table>",
    "heads": "<header><h1>Site</h1></header><div><div class=post-header><h1>{title}</h1></div><p>{lead}<p>{body}</div>",
}


def tree(html):
    return parse_layout(build_outline(html).layout)[0]


def make_unlabeled_page(n):
    """Build a page with no identifying tags or classes, one optional block, and more boilerplate than article text."""
    optional_block = (
        f"<div>{generate_text(('offer', n % 2), 50)}</div>" if n % 3 else ""
    )
    article = f"<h1>Story {n}</h1><p>{generate_text(n, 12)}<p>The end.</p><div>Tell a friend</div>"
    about = generate_text("about", 80)
    terms = generate_text("terms", 200)
    html = f"<div><h1>The Site</h1>{about}</div>{optional_block}<div>{article}</div><div>{terms}</div>"
    return html, f"Story {n} {generate_text(n, 12)} The end."


def make_article_page(layout, n):
    parts = {
        "title": f"Story {n}",
        "lead": generate_text(("lead", n), 10),
        "body": generate_text(n, 5 + 40 * n),
    }
    comments = "".join(
        f"<div class=r>{generate_text((n, i), 40)}</div>" for i in range(n)
    )
    return layout.format(
        **parts, remarks=comments, teaser=generate_text(("teaser", n), 30)
    ), " ".join(parts.values())


def make_templated_pages(templates):
    return [
        (f"{template}<div class=a>{generate_text(n, 12)}</div>", generate_text(n, 12))
        for n, template in enumerate(templates)
    ]


def notice(seed):
    return f"<div class=b>{generate_text(('notice', seed), 80)}</div>"


def make_sibling_divs(class_suffixes):
    def make_nested_divs(depth):
        return f"<div>{make_nested_divs(depth - 1)}</div>" * 4 if depth else ""

    return "".join(
        f"<div class=x{suffix}>{make_nested_divs(3)}</div>" for suffix in class_suffixes
    )


def make_sites():
    """Return a list of ``(html, expected text)`` pairs for each host."""
    body = generate_text("body", 15)
    empty_figures = "<figure></figure>" * 40
    assert make_sibling_divs("abcdefghijklm").count("<div") > MAX_SLOTS
    paywalled_site = [
        (
            f"<article><h1>Story {n}</h1><p>{generate_text(n, 12)}",
            f"Story {n} {generate_text(n, 12)}",
        )
        for n in range(70)
    ]
    paywalled_site += [
        (f"<article><h1>Story {n}</h1><p>Log in to read on", f"Story {n}")
        for n in range(70, 300)
    ]
    notice_template = f"{notice(0)}<div class=notice><p class=notice-text>{{}}<div class=ad>{{}}</div></div>"
    recipe_template = "<article><p>{}<div><h2>Needs</h2></div><table><td>Salt<td>{}</table><div>Tell a friend</div></article>"
    return {
        **{name: [page] for name, page in STANDALONE_PAGES.items()},
        **{
            name: [make_article_page(layout, n) for n in range(8)]
            for name, layout in ARTICLE_LAYOUTS.items()
        },
        "unmarked": [make_unlabeled_page(n) for n in range(200)],
        "unmarked-pair": [make_unlabeled_page(0), make_unlabeled_page(3)],
        "copies": [
            (f"<nav>{n}</nav><p class=ad>{n}<div><p>Same story</div>", "Same story")
            for n in range(5)
        ],
        "marked-copies": [
            (f"<div>Visitor {n}</div><article>Same story</article>", "Same story")
            for n in range(5)
        ],
        "mostly-constant": make_templated_pages(
            notice(n if n < 70 else "usual") for n in range(300)
        ),
        "rotating": make_templated_pages(notice(n % 70) for n in range(210)),
        "wide-frame": make_templated_pages(
            [empty_figures + notice(0) + empty_figures] * 4
        ),
        "deep-frame": make_templated_pages(["<div>" * 500 + notice(0)] * 4),
        "crowded-frame": make_templated_pages(
            [make_sibling_divs("abcdefghijklm") + notice(0)] * 4
        ),
        "walled": paywalled_site,
        "shared-body": [
            (f"<article><h1>Head {n}</h1><p>{body}</article>", f"Head {n} {body}")
            for n in range(2)
        ],
        "shared-block": [
            (f"<div><h1>Head {n}</h1><p>{body}</div>{notice(0)}", f"Head {n} {body}")
            for n in range(2)
        ],
        "syndicated": [
            (
                f"<article><h1>Head {n}</h1>{generate_text(0, 90)}",
                f"Head {n} {generate_text(0, 90)}",
            )
            for n in range(40)
        ],
        "overruled": [
            (notice_template.format(generate_text(n, 60), n), generate_text(n, 60))
            for n in range(5)
        ],
        "long-sidebars": make_templated_pages(
            f"<div class=sidebar>{generate_text(-n, 300)}</div>" for n in range(1, 6)
        ),
        "only-remarks": [
            (
                f"<h1>Clip {n}</h1><div class=comments>{generate_text(n, 99)}</div>",
                f"Clip {n}",
            )
            for n in range(5)
        ],
        "cells": [
            (
                recipe_template.format(generate_text(n, 20), n % 2),
                f"{generate_text(n, 20)} Needs Salt {n % 2}",
            )
            for n in range(12)
        ],
    }


SITES = make_sites()


def pages(spark, rows, n_partitions=7):
    return add_colliding_columns(
        create_local_table(spark, rows, PAGES_SCHEMA).repartition(n_partitions)
    )


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [
        (n, f"//{name}", html)
        for name, site in SITES.items()
        for n, (html, _) in enumerate(site)
    ]
    return extract_articles(pages(spark, rows)).orderBy("page_id").collect()


@pytest.mark.parametrize("name", SITES)
def test_extracts_full_article_without_boilerplate(extracted, name):
    assert [row.text for row in extracted if row.url == f"//{name}"] == [
        text for _, text in SITES[name]
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join), st.randoms())
def test_handles_arbitrary_markup_and_leaf_evidence(html, rng):
    layout, texts, unmarked_indices = build_outline(html)
    nodes = parse_layout(layout)
    leaves = get_leaves(nodes)
    assert all(text == " ".join(text.split()) for text in texts)
    assert unmarked_indices == [
        index for index, leaf in enumerate(leaves) if not leaf.under_mark
    ]
    evidence = {
        leaf: LeafEvidence(
            *map(rng.choice, ([1, 900], [0, 1], [False, True], [0, 2, 99]))
        )
        for leaf in leaves
    }
    assert select_article_leaves(nodes, evidence) <= set(leaves)


def test_simple_tree_matching_preserves_order_and_hierarchy():
    wrapper = Slot.of_page(
        tree(
            "<header></header><div><section></section><figure></figure></div><footer></footer>"
        )
    )
    match = match_trees(
        wrapper,
        tree(
            "<section></section><div><figure></figure></div><footer></footer><header>"
        ),
    )
    assert [node.label for node, _ in match.pairs()] == [
        "body",
        "div",
        "figure",
        "footer",
    ]


@settings(deadline=None, max_examples=300)
@given(HTML_TREES, HTML_TREES)
def test_simple_tree_matching_agrees_with_brute_force(html_a, html_b):
    def score_pair(a, b):
        return 1 + bool(set(a.values) & set(b.values))

    def brute_force_score(a, b):
        return score_pair(a, b) + max(
            sum(map(brute_force_score, children_a, children_b))
            for size in range(len(a.children) + 1)
            for children_a in combinations(a.children, size)
            for children_b in combinations(b.children, size)
            if [child.label for child in children_a]
            == [child.label for child in children_b]
        )

    match = match_trees(Slot.of_page(tree(html_a)), tree(html_b))
    assert (
        match.score
        == sum(score_pair(*pair) for pair in match.pairs())
        == brute_force_score(tree(html_a), tree(html_b))
    )


def test_saved_wrappers_handle_edge_case_rows_and_unseen_pages(
    spark, as_if_large, tmp_path
):
    long_text = generate_text(0, 100_000)
    hosts = ["https://news.example.org", "http://NEWS.example.org:80"]
    training_pages = [
        (n, f"{hosts[n % 2]}/{n}", make_unlabeled_page(n)[0]) for n in range(400)
    ]
    cases = [
        (None, None, "<p>No address", "No address"),
        (1, hosts[0], None, ""),
        (2, "", "", ""),
    ]
    cases += [(3, "http://lone.example.org", f"<p>{long_text}", long_text)] * 2
    induce_wrappers(pages(spark, [*training_pages, *cases]), f"{tmp_path}/wrappers")
    wrappers = Wrappers.load(spark, f"{tmp_path}/wrappers")
    assert dict(wrappers.trees.select("host", "n_pages").collect()) == {
        "news.example.org": 401,
        "lone.example.org": 2,
    }

    cases += [
        (500, "//news.example.org/new", *make_unlabeled_page(500)),
        (501, "//new.example.org", "<p>Hello", "Hello"),
    ]
    result = extract_articles(pages(spark, cases), wrappers)
    assert_same_rows(
        result.collect(),
        [(page_id, url, text, len(text)) for page_id, url, _, text in cases],
    )


def test_site_exceeding_max_slots_is_deterministic_across_row_order_and_partitioning(
    spark, monkeypatch
):
    merged_trees = []
    original_merge_trees = extraction._merge_trees

    def spy_merge_trees(layouts):
        merged = original_merge_trees(layouts)
        merged_trees.append(merged.first().wrapper)
        return merged

    monkeypatch.setattr(extraction, "_merge_trees", spy_merge_trees)
    monkeypatch.setattr(extraction, "GROUP_SIZE", 4)
    site = make_templated_pages(
        make_sibling_divs(suffix) + notice(0) for suffix in "abcdefghijklmnopqrst"
    )
    rows = [(n, "//crowded.example.org", html) for n, (html, _) in enumerate(site)]
    for input_rows, n_partitions in ((rows, 5), (rows[::-1], 1)):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            result = (
                extract_articles(pages(spark, input_rows, n_partitions))
                .orderBy("page_id")
                .collect()
            )
        assert [row.text for row in result] == [text for _, text in site]
    assert (
        merged_trees[0] == merged_trees[1]
        and len(list(Slot.from_json(merged_trees[0]).walk())) == MAX_SLOTS
    )


def test_empty_input_returns_empty_result(spark):
    assert extract_articles(pages(spark, [])).count() == 0


def test_html_extraction_query_returns_article_element_text(spark, sample_dir):
    def get_article_text(html):
        return " ".join(
            unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", html)[0])
            ).split()
        )

    expected = [
        (page.page_id, page.url, get_article_text(page.html))
        for page in read_pages(spark, sample_dir).collect()
    ]
    assert_same_rows(
        queries.html_extraction(spark, sample_dir).drop("n_chars").collect(), expected
    )
