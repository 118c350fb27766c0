"""Tests for per-host wrapper induction and main text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from netweir.llm.html_blocks import parse_blocks
from netweir.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    main_text,
    page_main_texts,
)
from netweir.llm.wrappers import Term, apply, merge, build_page_expression
from netweir.sources.datasets import create_local_table
from tests.compare import as_rows, to_multiset
from tests.llm.corpora import (
    make_random_text,
    read_stored_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/b>About us</a></ul>"
COOKIE_NOTICE = (
    "All rights reserved by the owners of this site, who keep a note of your visit."
)

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><div id=cookie-bar>{notice}</div><main><article>
        <header><h1>{title}</h1></header>{body}<div class="adSlot">{advert}</div><form>Sign up<input></form></article>
        <section id=comments>{articles}</section></main><aside>{advert}</aside><footer>{notice}""",
    "named boxes": """<div class="page has-sidebar"><div class=site-header>{menu}</div><div class=content-sidebar-wrap>
        <div class="post post-{seed}"><h1 class=entry-title>{title}</h1><div class=entry-content>{body}</div></div>
        <div class=sidebar>Archive</div></div></div>""",
    "meaningless names": """<div class=xq>{menu}</div>{maybe}<div class=zr><div class=kf><h1>{title}</h1>{body}
        <div class=tt>Tell your friends</div></div><div class=mw>{boxes}</div></div><div class=pv>{notice}</div>""",
    "nameless boxes": """<div>{menu}</div><div>Welcome to our site</div><div><h2>{title}</h2>{body}</div>
        <div>{notice}</div>""",
    "table": """<table><tr><td colspan=2>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}</table>""",
    "flat": "<a href=/>Home</a><h1>{title}</h1>{body}<div>{notice}</div>",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML and expected article text for a page with the given layout."""
    title = make_random_text(-seed - 1, 5)
    paragraphs = [
        make_random_text(100 * seed + n, 3 + 40 * (seed % 4))
        for n in range(1 + seed % 5)
    ]
    tags = ["p", "p", "h3", "blockquote", "p"][seed % 2 :] + ["p"]
    comments = [make_random_text(7000 + seed + n, 40) for n in range(seed % 6)]
    markup = LAYOUTS[layout].format(
        seed=seed,
        menu=MENU_HTML,
        notice=COOKIE_NOTICE,
        title=title,
        body="".join(f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, paragraphs)),
        advert=make_random_text(5000 + seed, 6),
        maybe=f"<div class=bb>{make_random_text(6000 + seed, 8)}</div>" * (seed % 2),
        articles="".join(f"<article><p>{text}</article>" for text in comments),
        boxes="".join(
            f"<div class=hh><div class=uu>reader {len(text)}</div><p>{text}</div>"
            for text in comments
        ),
    )
    return f"<html><head><title>{title}</title></head><body>{markup}", " ".join(
        [title, *paragraphs]
    )


def induce_wrapper(*pages: str) -> Term:
    return reduce(
        merge, (build_page_expression(parse_blocks(markup)) for markup in pages)
    )


def test_mismatches_become_slots_optionals_and_repeats():
    def make_item(text: str) -> str:
        return f"<dt>{text}<dd>{text}!"

    pages = [
        f"<h1>Books</h1><dl>{make_item('a')}</dl>",
        f"<h1>Books</h1><center>Sale</center><dl>{make_item('b')}{make_item('c')}</dl>",
        f"<h1>Books</h1><dl>{make_item('d')}{make_item('e')}{make_item('f')}</dl>",
    ]
    assert str(Term.from_bytes(induce_wrapper(*pages).to_bytes())) == (
        "[h1[(#fixed?)+] center[(#text?)+]? (dl[(dt[(#text?)+] dd[(#text?)+])+]?)+]"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    pages = [make_page(layout, seed) for seed in range(30)]
    wrapper = induce_wrapper(*[markup for markup, _ in pages])
    assert [main_text(markup, wrapper) for markup, _ in pages] == [
        text for _, text in pages
    ]


SINGLE_PAGE_CASES = {
    "": "",
    "just  text": "just text",
    "<nav>only</nav><footer>furniture": "",
    "<div>stray</div><article></article>": "",
    "<article><p>un<b>bro</b>ken<br>line<p>a &amp;amp; b&#x21;&nbsp;&copy; 1 < 2": "unbroken line a &amp; b! © 1 < 2",
    "<ARTICLE title='a>b'>x<!-- <p>no --><script>'</article>'</script>y</i></p>z<style>": "xy z",
    "<article>a<span hidden>b<span>c</span>d</span><pre><span class=comment>e</span></pre></article>": "a e",
    "<article><h1><a href=/>Linked</a></h1><p><a href=/>text</a></article>": "Linked text",
    "<article><p>&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";": "A \ufffd",
    "<div>" * 5000 + "deep" + "</div>" * 5000: "deep",
    "<article>"
    + "<p>many</p><div>blocks</div>" * 5000: " ".join(["many blocks"] * 5000),
}


@pytest.mark.parametrize("markup", SINGLE_PAGE_CASES, ids=range(len(SINGLE_PAGE_CASES)))
def test_edge_case_markup_yields_same_text_with_and_without_wrapper(markup):
    assert (
        main_text(markup)
        == main_text(markup, induce_wrapper(*[markup] * 4))
        == SINGLE_PAGE_CASES[markup]
    )


DEEP_NESTING_CASES = {
    "<nav>menu</nav><p>text</p><div class=ad>buy</div><span hidden>unseen</span><footer>legal": "text",
    "<div>a longer stray line</div><article><h1>title</h1><p>text{deep}</article>": "title text",
    "<div>a longer stray line</div><main><p>text{deep}</main>": "text",
    "<p>text</p><div class=comments>{deep}remark": "text",
    "<div class=content-sidebar-wrap><h1>title</h1><p>the text</p><div class=sidebar>{deep}more": "title the text",
}


@pytest.mark.parametrize("depth", [0, 70, 3000])
@pytest.mark.parametrize(
    "markup", DEEP_NESTING_CASES, ids=range(len(DEEP_NESTING_CASES))
)
def test_detects_boilerplate_and_articles_at_any_depth(markup, depth):
    nested_divs = "<div>" * depth
    assert (
        main_text(nested_divs + markup.format(deep=nested_divs))
        == DEEP_NESTING_CASES[markup]
    )


@pytest.mark.parametrize(
    "opening", ["<article>", "<main><article>", "<div class=sidebar>", "<ul><li>"]
)
def test_handles_deeply_nested_elements(opening):
    markup = opening * 5000 + "<h1>title</h1>"
    assert (
        main_text(markup, Term.from_bytes(induce_wrapper(markup, markup).to_bytes()))
        == "title"
    )


TAG_SOUP = st.lists(
    st.sampled_from(
        "<div>|<div class=a>|<div class=b>|</div>|</div>|<p>|<li>|<h1>|x |y ".split("|")
    )
)


@settings(deadline=None, max_examples=300)
@given(st.lists(TAG_SOUP.map("".join), min_size=1, max_size=5))
def test_applying_wrapper_preserves_all_blocks(pages):
    wrapper = induce_wrapper(*pages)
    page_expression = build_page_expression(parse_blocks(pages[0]))
    original_bytes = wrapper.to_bytes()
    apply(wrapper, page_expression)
    blocks = sorted(block for term in page_expression.walk() for block in term.blocks)
    assert " ".join(block.text for block in blocks).split() == re.findall(
        "[xy]", pages[0]
    )
    assert wrapper.to_bytes() == original_bytes


def create_pages_df(spark, rows: list[tuple[str, str, str]]):
    return create_local_table(
        spark,
        [(n, f"http://{host}/", markup) for n, (host, markup, _) in enumerate(rows)],
        PAGES_SCHEMA,
    )


def count_text_mismatches(
    spark, rows: list[tuple[str, str, str]], wrappers=None
) -> int:
    """Count the `(host, markup, expected_text)` rows whose extracted text differs from the expected text."""
    actual = sorted(
        as_rows(
            extract_main_text(create_pages_df(spark, rows), wrappers).select(
                "page_id", "text"
            )
        )
    )
    return sum(text != row[2] for (_, text), row in zip(actual, rows, strict=True))


def encode_as_letters(number: int) -> str:
    return "q" + "".join(chr(ord("g") + int(digit)) for digit in str(number))


@pytest.mark.parametrize("width", [4, 5, 8, 40])
@pytest.mark.parametrize("kinds", [3, 40])
def test_excludes_flat_comment_lists_of_any_width(width, kinds):
    def make_page_with_comments(seed: int, num_comments: int) -> tuple[str, str]:
        class_names = [
            encode_as_letters(i % kinds) for i in range(width)
        ] * num_comments
        comment_divs = "".join(
            f"<div class={name}>{make_random_text(1000 * seed + n, 10)}</div>"
            for n, name in enumerate(class_names)
        )
        body = make_random_text(seed, 10 * width)
        return (
            f"<div class=kf><h1>t{seed}</h1><p>{body}</div><div class=mw>{comment_divs}</div>",
            f"t{seed} {body}",
        )

    pages = [
        make_page_with_comments(seed, num_comments)
        for seed, num_comments in enumerate([5, 1, 2, 4, 7], 1)
    ]
    wrapper = induce_wrapper(*[markup for markup, _ in pages])
    assert [main_text(markup, wrapper) for markup, _ in pages] == [
        text for _, text in pages
    ]


def test_extracts_full_text_for_host_without_template(spark):
    def make_irregular_page(seed: int) -> str:
        return f"<article><h1>t{seed}</h1><div class='{make_random_text(seed, 4)}'><p>text {seed}</div></article>"

    assert (
        count_text_mismatches(
            spark,
            [
                ("odd.net", make_irregular_page(seed), f"t{seed} text {seed}")
                for seed in range(600)
            ],
        )
        == 0
    )


def test_large_hosts_retain_all_templates_and_lists(spark, as_at_scale):
    base_pages = [make_page("meaningless names", seed) for seed in range(6)]
    large_boilerplate = "".join(
        f"<div class={encode_as_letters(n)}>fixed line {n}</div>" for n in range(800)
    )
    rows = [
        ("many.net", f"<div class={encode_as_letters(n)}>{markup}", text)
        for n in range(150)
        for markup, text in base_pages
    ]
    for n, layout in enumerate(LAYOUTS):
        rows += [(f"site{n}.net", *make_page(layout, seed)) for seed in range(30)]
        rows.append(
            (
                f"site{n}.net",
                f"<article><h1>index</h1></article>{large_boilerplate}",
                "index",
            )
        )
    rows += [
        ("vast.net", markup + large_boilerplate, text) for markup, text in base_pages
    ] + [("small.net", *pair) for pair in base_pages]
    assert count_text_mismatches(spark, rows) == 0


def test_large_host_template_generalises_to_unique_and_unseen_layouts(spark):
    def make_unique_page(seed: int) -> tuple[str, str, str]:
        offer = f"<div>offer {seed}</div>" * (seed % 2)
        article = f"<div class=kf><h1>title {seed}</h1><div class={encode_as_letters(seed)}><p>text {seed}</div></div>"
        return (
            "one.net",
            f"{offer}{article}<div>{COOKIE_NOTICE}</div>",
            f"title {seed} text {seed}",
        )

    wrappers = infer_wrappers(
        create_pages_df(spark, [make_unique_page(seed) for seed in range(600)])
    )
    assert (
        count_text_mismatches(
            spark, [make_unique_page(seed) for seed in range(550, 650)], wrappers
        )
        == 0
    )


def test_infers_wrappers_per_host_and_preserves_edge_case_rows(spark, as_at_scale):
    site_rows = [
        (f"http://site{n}.net/", *make_page(layout, seed))
        for n, layout in enumerate(LAYOUTS)
        for seed in range(30)
    ]
    large_host_rows = [
        (f"http://BUSY.net/{seed}", *make_page("meaningless names", seed))
        for seed in range(1200)
    ]
    edge_case_rows = [
        (None, None, ""),
        ("http://site0.net/", None, ""),
        *(("no host", *pair) for pair in SINGLE_PAGE_CASES.items()),
    ]
    rows = [*site_rows, *large_host_rows, *edge_case_rows, *edge_case_rows]
    pages = with_conflicting_columns(
        create_local_table(
            spark, [(None, url, markup) for url, markup, _ in rows], PAGES_SCHEMA
        )
    )
    result_df = extract_main_text(pages.withColumn("text", pages.url)).select(
        "url", "text", "n_chars", "host"
    )
    assert to_multiset(result_df) == Counter(
        (url, text, len(text), "theirs") for url, _, text in rows
    )
    assert to_multiset(infer_wrappers(pages)) == to_multiset(
        infer_wrappers(pages.orderBy("html"))
    )


def test_empty_input_returns_no_rows(spark):
    assert as_rows(extract_main_text(create_local_table(spark, [], PAGES_SCHEMA))) == []


def test_job_extracts_text_of_each_article_element(spark, large_dir):
    def get_article_text(markup: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", markup)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    rows = read_stored_rows(large_dir, "pages", ["page_id", "url", "html"])
    expected = [
        (page_id, url, get_article_text(markup), len(get_article_text(markup)))
        for page_id, url, markup in rows
    ]
    assert sorted(as_rows(page_main_texts(spark, large_dir))) == sorted(expected)
