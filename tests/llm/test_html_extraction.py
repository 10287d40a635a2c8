"""Tests for wrapper inference and text extraction on synthetic sites with known articles."""

from functools import reduce
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowlens.llm.html_extraction import extract_main_text, infer_wrappers
from flowlens.llm.html_tokens import TEXT, tokenize
from flowlens.llm.main_text import extract_article_text
from flowlens.llm.wrappers import (
    absorb,
    mark_as_single_page,
    dumps,
    loads,
    build_page_pattern,
)
from tests.llm.support import (
    collect_ordered_by_id,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, collect_rows

SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><h1>{title}</h1>
        {body}<div class="ad-slot">{noise}</div><form><label>Mail</label></form></article>
        <section id="comments"><article><p>{noise}</p></article></section></main>
        <aside>{noise}</aside><footer>{legal}</footer>""",
    "classes": """<div class="cookieBanner">{legal}</div><div class="page has-sidebar">
        <div class="post"><h1>{title}</h1><div class="text">{body}</div></div>
        <div class="sidebar"><p>{noise}</p></div></div><div class="comments">{replies}</div>""",
    "meaningless": """<div class="k">{menu}</div><div class="x">{legal}</div><div class="y">
        <h1>{title}</h1>{body}<div class="z">Tell your friends</div>
        <div class="v">{menu}</div></div><div class="w">{replies}</div>""",
    "sections": """<div>{menu}</div><div><h1>{title}</h1>{sections}</div><div>{legal}</div>""",
    "divisions": """<div>{menu}</div><div><h2>{title}</h2>{divisions}</div><div>{legal}</div>""",
    "byline": "<article><header><h1>{title}</h1><p>{noise}</p></header>{body}</article>",
    "bare": "<div>{menu}</div><div><h1>{title}</h1>{body}</div><div><p>{legal}</p></div>",
    "table": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}
        <tr><td>{legal}</table></form>""",
    "inline": """<article><h1>{title}<span hidden>{noise}</span></h1><video>{noise}</video>{body}
        <span class="ad"><span>Buy</span>{noise}</span><div><label>{noise}<input></label></div>
        <div aria-hidden="true">{noise}</div></article>""",
    "discussed": """<article><h1>{title}</h1>{body}<div class="w">{replies}</div></article>""",
    "answered": """<div>{menu}</div><div><h1>{title}</h1>{body}<div>{replies}</div></div>""",
    "teasers": """<div class="y"><h1>{title}</h1>{body}</div>
        <div class="s"><article><h3><a href="/next">Read on</a></h3></article></div>""",
    "letters": """<div class="y"><h1>{title}</h1>{body}</div><div class="s">
        <article><b>Al</b><p>{noise}</article><article><b>Bo</b><p>{noise}</article></div>""",
    "column": """<div class="y"><h1>{title}</h1>{body}</div><div class="s"><p>{noise}</p></div>""",
    "main": "<header>Site</header><main><header><h1>{title}</h1></header>{body}</main>",
    "blog": """<div class="post"><div class="entry-header"><h1>{title}</h1></div>
        <div class="entry-content">{body}</div></div><div class="footer">{legal}</div>""",
    "flat": """<div class="header"><h1>Site</h1></div><h1>{title}</h1>{body}
        <p class="q">{legal}</p>""",
    "tagged": """<div class="story has-comments tag-social"><h2>{title}</h2>{body}</div>
        <div>{legal}</div>""",
}


def generate_site_pages(layout, pages=12):
    """Yield (HTML, article text) for each page. The legal notice is longer than any article."""
    rng = Random(0)
    legal = generate_text(Random(1), 400)
    for i in range(pages):
        title, blocks = generate_text(rng, 4), [
            generate_text(rng, 40) for _ in range(1 + i % 5)
        ]
        links = (
            f'<li><a href="/{n}">{generate_text(rng, 3)}</a>'
            for n in range(rng.randint(1, 6))
        )
        format_reply = "<div><div class='n'>{}</div><p>{}</p></div>".format
        page = LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{block}</p>" for block in blocks),
            sections="<aside>Buy</aside>".join(
                f"<section><p>{b}</section>" for b in blocks
            ),
            divisions="".join(f"<div>{block}</div>" for block in blocks),
            menu=f"<ul>{''.join(links)}</ul>",
            replies="".join(
                format_reply(generate_text(rng, 1), generate_text(rng, 60))
                for _ in range(i % 4)
            ),
            noise=generate_text(rng, 300),
            legal=legal,
        )
        yield page, " ".join([title, *blocks])


def make_slug(number):
    """Encode a number as a unique alphabetic slug, since element labels ignore digits."""
    return "x" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def create_single_host_df(spark, samples):
    rows = [
        (page_id, "http://one.example/", page)
        for page_id, (page, _) in enumerate(samples)
    ]
    return create_df(spark, SCHEMA, rows)


def learn_wrapper_from_pages(*pages):
    patterns = (
        mark_as_single_page(build_page_pattern(tokenize(page)), i)
        for i, page in enumerate(pages)
    )
    return reduce(absorb, patterns)


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<p>a", "<p>b"], "<p>#text</>"),
        (["<h1>Hi</h1><p>" + text for text in "abc"], "<h1>#const</><p>#text</>"),
        (["<p>a", "<h2>b</h2><p>c"], "(<h2>#text</>)?<p>#text</>"),
        (["<ul><li>a</ul>", "<ul><li>a<li>b<li>c</ul>"], "<ul>(<li>#text</>)+</>"),
        (["<ul></ul>", "<ul><li>a<li>b</ul>"], "<ul>(<li>#text</>)*</>"),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f<dt>g<dd>h"],
            "(<dt>#text</><dd>#text</>)+",
        ),
    ],
)
def test_mismatches_generalize_to_text_slots_optionals_and_repeats(pages, expression):
    assert (
        learn_wrapper_from_pages(*pages).notation()
        == learn_wrapper_from_pages(*pages[::-1]).notation()
        == expression
    )


MARKUP_TOKENS = (
    "<p> </p> <div> </div> <li> <h2> <td> <br> <b> <!-- --> <script> < &#x a b".split()
)


@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP_TOKENS), max_size=60).map("".join), min_size=2
    )
)
def test_alignment_does_not_drop_or_duplicate_blocks(pages):
    aligned = absorb(
        learn_wrapper_from_pages(pages[0]),
        loads(dumps(learn_wrapper_from_pages(*pages[1:]))),
    )
    blocks = sorted(block for part in aligned.walk() for block in part.blocks)
    assert [text for _, text in blocks] == [
        t for kind, t, _ in tokenize(pages[0]) if kind == TEXT
    ]


@pytest.fixture(scope="module")
def crawl(spark):
    samples = [
        (f"http://{name}.example/", *page)
        for name in LAYOUTS
        for page in generate_site_pages(name)
    ]
    pages = create_df(
        spark,
        SCHEMA,
        [(page_id, url, page) for page_id, (url, page, _) in enumerate(samples)],
    )
    return pages, [article for _, _, article in samples]


def test_extracts_exact_article_from_every_layout(crawl):
    pages, articles = crawl
    assert (
        collect_ordered_by_id(extract_main_text(pages), "text", "page_id") == articles
    )


def test_legal_notice_breaks_extraction_without_host_wrapper(crawl):
    pages, articles = crawl
    result = extract_main_text(
        pages.filter("url LIKE '%bare%'"), infer_wrappers(pages.limit(0))
    )
    assert not set(collect_ordered_by_id(result, "text", "page_id")) & set(articles)


def test_wrappers_are_independent_of_partitioning_and_preserve_all_labels(crawl):
    pages, _ = crawl
    first, second = (
        sorted(collect_rows(infer_wrappers(pages.repartition(n)))) for n in (1, 7)
    )
    assert first == second and len(first) == len(LAYOUTS)
    host_labels = {
        (host, part.label)
        for host, wrapper, _ in first
        for part in loads(wrapper).walk()
    }
    page_patterns = (
        (name, learn_wrapper_from_pages(page))
        for name in LAYOUTS
        for page, _ in generate_site_pages(name)
    )
    assert host_labels == {
        (f"{name}.example", part.label)
        for name, pattern in page_patterns
        for part in pattern.walk()
    }


@pytest.mark.parametrize("layout", ["bare", "meaningless"])
def test_rare_layout_extraction_is_unaffected_by_other_layouts_on_host(spark, layout):
    rare_samples = list(generate_site_pages(layout, pages=4))
    rng = Random(2)
    common_samples = []
    for i in range(300 * 6):
        title = generate_text(rng, 4)
        body = generate_text(rng, 20)
        page = f"<section class='{make_slug(i % 300)}'><h1>{title}</h1><p>{body}</p></section>"
        common_samples.append((page, f"{title} {body}"))
    other_host_pages = create_df(
        spark, SCHEMA, [(-2, None, "<p>one"), (-1, "http://two.example/", "<p>two")]
    )
    for samples in (rare_samples, rare_samples + common_samples):
        pages = add_conflicting_columns(
            create_single_host_df(spark, samples).union(other_host_pages),
            ["text", "salt", "wrapper"],
        )
        result = extract_main_text(pages)
        assert collect_ordered_by_id(result, "text", "page_id") == [
            "one",
            "two",
            *(text for _, text in samples),
        ]
        assert sorted(result.columns) == sorted(pages.columns)
    assert (
        max(len(loads(row.wrapper).walk()) for row in infer_wrappers(pages).collect())
        > 1_500
    )


def test_merge_sums_page_counts_regardless_of_layout_order():
    pages = [f"<div class='{make_slug(i)}'>text</div>" for i in range(3)]
    wrapper = absorb(
        learn_wrapper_from_pages(*pages), learn_wrapper_from_pages(*pages[::-1])
    )
    assert [part.pages for part in wrapper.parts] == [2, 2, 2]


def test_teasers_from_other_pages_do_not_outweigh_article(spark):
    rng, samples = Random(3), []
    for i in range(150):
        body = generate_text(rng, 60)
        teaser = f"<p id='{make_slug(i)}'>{generate_text(rng, 10)}</p>"
        samples.append(
            (f"<div class='y'><p>{body}</p></div><div class='s'>{teaser}</div>", body)
        )
    texts = collect_ordered_by_id(
        extract_main_text(create_single_host_df(spark, samples)), "text", "page_id"
    )
    assert texts == [article for _, article in samples]


@pytest.mark.parametrize("ending", ["<div>", "<div class='z'>"])
def test_removes_trailing_boilerplate_after_many_unique_heading_ids(spark, ending):
    rng, samples = Random(4), []
    for i in range(600):
        blocks = [generate_text(rng, 4), generate_text(rng, 30)]
        page = "<article><h1>{}</h1><p>{}</p>".format(*blocks)
        for section in range(1 + i % 3):
            blocks += [generate_text(rng, 3), generate_text(rng, 30)]
            page += "<h2 id='{}'>{}</h2><p>{}</p>".format(
                make_slug(3 * i + section), *blocks[-2:]
            )
        samples.append(
            (f"{page}{ending}Tell your friends</div></article>", " ".join(blocks))
        )
    texts = collect_ordered_by_id(
        extract_main_text(create_single_host_df(spark, samples)), "text", "page_id"
    )
    assert texts == [article for _, article in samples]


def test_aligns_siblings_at_any_offset():
    headings = "".join(f"<h2 id='{make_slug(i)}'>a</h2>" for i in range(500))
    wrapper = learn_wrapper_from_pages(f"{headings}<div><p>b</p></div>", "<div>c</div>")
    assert [part.pages for part in wrapper.parts if part.label == "div"] == [2]


def test_fully_aligns_long_sibling_lists_without_unique_labels():
    rng = Random(5)
    tags = [
        rng.choice(pair) for pair in [("p", "pre"), ("h2", "h3"), ("h4", "h5")] * 700
    ]
    blocks = [
        f"<{tag} class='{make_slug(i % 5)}'>a</{tag}>" for i, tag in enumerate(tags)
    ]
    wrapper = learn_wrapper_from_pages("".join(blocks), "".join(blocks[750:]))
    assert len(wrapper.parts) == len(blocks)


@pytest.mark.parametrize("depth", [59, 60, 100, 3_000])
@pytest.mark.parametrize("outer", ["<div>", "<main>", "<div class='sidebar-left'>"])
def test_removes_boilerplate_at_any_nesting_depth(outer, depth):
    advert = f"<div class='ad'>{'<div>' * depth}Buy{'</div>' * depth}now</div>"
    article = f"<article><h1>Title</h1><p>one</p>{advert}<aside>Side</aside><p>two</p></article>"
    page = f"{outer * depth}<nav>Menu</nav>{article}<footer>Legal</footer>"
    aligned = absorb(
        learn_wrapper_from_pages(page), loads(dumps(learn_wrapper_from_pages(page)))
    )
    assert extract_article_text(aligned) == "Title one two"


def test_deeply_nested_end_tags_close_matching_elements():
    page = f"<div class='ad'>{'<div>' * 100}Buy{'</div>' * 100}now</div><p>text</p>"
    assert extract_article_text(learn_wrapper_from_pages(page)) == "text"


def test_handles_edge_case_pages_and_conflicting_columns(spark):
    # Several of these pages are intentionally malformed.
    cases = [
        (None, ""),
        ("", ""),
        ("plain  text", "plain text"),
        ("plain  text", "plain text"),
        (
            "<P title='>'>a<b>b</b>\n c<br>&lt;d&gt; &amp;lt; &#233;</div>",
            "ab c <d> &lt; é",
        ),
        (
            '<title>t</title><script>"</p>x"</script><!-- <p>y --><p>1 < 2<style>z',
            "1 < 2",
        ),
        ("<p>&#" + "9" * 5_000 + ";<p hidden>x", "�"),
        ("<div>side</div><article></article>", ""),
        ("<div>" * 5_000 + "deep", "deep"),
        ("".join(f"<p>{n}" for n in range(30_000)), " ".join(map(str, range(30_000)))),
    ]
    for url in (None, "not an address", "http://one.example/"):
        pages = create_df(
            spark,
            SCHEMA,
            [(page_id, url, page) for page_id, (page, _) in enumerate(cases)],
        )
        result = extract_main_text(
            add_conflicting_columns(pages, ["text", "host", "wrapper"])
        )
        assert collect_ordered_by_id(result, "text", "page_id") == [
            text for _, text in cases
        ]
    assert result.first().host == "host"
    assert extract_main_text(create_df(spark, SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>one<span style='DISPLAY: none'>x</span>.", ["one."]),
        ("<p>one <span class='ad'>never closed<p>two", ["one", "two"]),
        ("<div><label>never closed</div>two", ["two"]),
        ("<p><i class='share'/>one <img class='ad'>two", ["one two"]),
        ("<p>see <a class='popup' href='/'>this</a>", ["see this"]),
        ("<pre>x = 1 <span class='comment'># why</span></pre>", ["x = 1 # why"]),
    ],
)
def test_inline_boilerplate_removal_preserves_content(page, blocks):
    assert [text for kind, text, _ in tokenize(page) if kind == TEXT] == blocks


@pytest.mark.parametrize(
    ("outer", "record"),
    [
        ("div", "<div><h2>{}</h2><p>{}</p></div>"),
        ("table", "<tr><th>{}<td>{}"),
        ("ol", "<li>{}<p>{}</p></li>"),
    ],
)
def test_trailing_sections_tables_and_lists_are_not_classified_as_replies(
    outer, record
):
    rng = Random(0)
    texts = [generate_text(rng, count) for count in (30, 1, 40, 1, 40)]
    page = f"<article><p>{{}}</p><{outer}>{record * 2}</{outer}></article>".format(
        *texts
    )
    assert extract_article_text(learn_wrapper_from_pages(page)) == " ".join(texts)


def test_duplicate_articles_are_not_classified_as_boilerplate(spark):
    format_page = (
        "<div class='ad'>{}</div><div class='story'>The only story</div>".format
    )
    pages = create_df(
        spark,
        SCHEMA,
        [
            (page_id, "http://one.example/", format_page(page_id))
            for page_id in range(9)
        ],
    )
    assert set(collect_ordered_by_id(extract_main_text(pages), "text", "page_id")) == {
        "The only story"
    }
