"""Test main text extraction on synthetic HTML pages with known article content."""

import html
import math
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pingrid.llm import queries
from pingrid.llm.main_text import (
    composite_density,
    extract_main_text,
    html_to_main_text,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df, generate_prose, words

PAGES_SCHEMA = pa.schema({"page_id": pa.int64(), "html": pa.string()})

LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{note}</title><style>p {{}}</style></head>
        <body><header><h1>Site</h1><p>{note}</header><nav>{menu}</nav><main><article>{article}
        <footer>{note}</footer></article><section id="comments">{comments}</section></main>
        <aside><p>{long}</aside><form><p>{note}<input></form><footer>{note}</footer>""",
    "named": """<div class="page has-sidebar"><div id="cookie-notice"><p>{long}</div>
        <div class="top-menu">{menu}</div><div class="post">{article}
        <div class="ad ad2">{note}</div><div class="comments">{comments}</div></div>
        <div role="complementary">{long}</div></div>""",
    "nameless": """<div class="a">{note}</div><div class="b">{menu}</div><div class="c">
        <div class="d">{article}</div><div class="e"><h3>More</h3>{menu}</div></div>
        <div class="f">{note} <a href="/legal">Legal</a></div>""",
    "table": """<TABLE><TR><TD COLSPAN=2>{note}<TR><TD>{menu}<TD>{article}
        <TR><TD><A HREF=/>Home</A> {note}</TABLE>""",
    "one form": "<form><div>{menu}</div><div>{article}</div><div>{note}</div></form>",
}


def menu(rng):
    return (
        "<ul>"
        + "".join(f'<li><a href="/">{word}</a>' for word in words(rng, 8))
        + "</ul>"
    )


def paragraphs(blocks):
    return "".join(f"<p>{block}</p>" for block in blocks)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    for seed in range(50):
        rng = random.Random(seed)
        title = generate_prose(rng, 4)
        list_item = generate_prose(rng, 1)
        blocks = [
            generate_prose(rng, rng.randint(30, 90)) for _ in range(rng.randint(2, 8))
        ]
        html_blocks = [
            re.sub(r" (\w+) ", r' <a href="?a>b">\1</a>\n', blocks[0], count=1),
            *blocks[1:],
        ]
        page = LAYOUTS[layout].format(
            article=f"<h1>{title}</h1>{paragraphs(html_blocks)}<ul><li>{list_item}<li><b>x</b>y</ul>",
            comments=f"<article>{paragraphs(generate_prose(rng) for _ in range(12))}</article>",
            long=generate_prose(rng, 400),
            menu=menu(rng),
            note=generate_prose(rng, 12),
        )
        assert html_to_main_text(page).split("\n\n") == [
            title,
            *blocks,
            list_item,
            "xy",
        ]


BYLINES = [
    '<a href="/u">{}</a>',
    "{} wrote:",
    "<b>{}</b> 3 May 2026",
    "{} <time>noon</time>",
]


@pytest.mark.parametrize("byline", [*BYLINES, "{}", "<b>@{}_77</b>"])
@pytest.mark.parametrize(
    "thread, box", [("div", "div"), ("ol", "li"), ("section", "article")]
)
def test_prefers_short_article_over_unlabeled_comments(byline, thread, box):
    for seed in range(30):
        rng = random.Random(seed)
        blocks = [
            generate_prose(rng, rng.randint(15, 60)) for _ in range(rng.randint(1, 3))
        ]
        comments = "".join(
            f"<{box}><div>{byline.format(*words(rng, 1))}</div>"
            f"{paragraphs(generate_prose(rng, 70) for _ in range(rng.randint(1, 4)))}</{box}>"
            for _ in range(rng.randint(2, 9))
        )
        page = f"""{menu(rng)}<div><div><h1>Title</h1>{paragraphs(blocks)}</div>
            <{thread}><h3>What you think</h3>{comments}</{thread}></div>"""
        assert html_to_main_text(page).split("\n\n") == ["Title", *blocks]


@pytest.mark.parametrize(
    "caption", ["1 Comment", "Kommentare (1)", "À lire aussi:", "COMENTARIO"]
)
def test_detects_single_long_comment_by_heading(caption):
    for seed in range(30):
        rng = random.Random(seed)
        blocks = [
            generate_prose(rng, rng.randint(15, 60)) for _ in range(rng.randint(1, 3))
        ]
        comment = paragraphs(generate_prose(rng, 90) for _ in range(rng.randint(1, 6)))
        page = f"""{menu(rng)}<div><div><h1>Title</h1>{paragraphs(blocks)}</div>
            <div><h2>{caption}</h2><div>{comment}</div></div></div>"""
        assert html_to_main_text(page).split("\n\n") == ["Title", *blocks]


@pytest.mark.parametrize("heading", ["h2", "h4"])
def test_sections_with_short_headings_are_not_treated_as_comments(heading):
    rng = random.Random(3)
    lead = generate_prose(rng, 30)
    sections = [
        [name, generate_prose(rng, 80), generate_prose(rng, 80)]
        for name in ("Method", "Comments in code")
    ]
    sections_html = "".join(
        f"<div><{heading}>{s[0]}</{heading}>{paragraphs(s[1:])}</div>" for s in sections
    )
    page = f"{menu(rng)}<div><div><h1>Title</h1><p>{lead}</div><div>{sections_html}</div></div>"
    assert set(html_to_main_text(page).split("\n\n")) >= set(sum(sections, []))


@pytest.mark.parametrize(
    "name", ["cookieBanner", "SideBar", "side-bar", "Story_adSlot__x1Yz"]
)
def test_detects_boilerplate_by_compound_class_name(name):
    rng = random.Random(4)
    first, notice, second = (generate_prose(rng, 50) for _ in range(3))
    page = f'<div class="loadMore"><p>{first}<div class="{name}"><p>{notice}</div><p>{second}</div>'
    assert html_to_main_text(page).split("\n\n") == [first, second]


@pytest.mark.parametrize("has_lead", [True, False])
def test_dated_article_entries_are_not_treated_as_comments(has_lead):
    rng = random.Random(2)
    lead = [generate_prose(rng, 60)] * has_lead
    entries = [
        [f"{day} May 2026", generate_prose(rng, 60), generate_prose(rng, 60)]
        for day in range(1, 5)
    ]
    entries_html = "".join(f"<div>{paragraphs(entry)}</div>" for entry in entries)
    page = f"{menu(rng)}<div><h1>Diary</h1>{paragraphs(lead)}{entries_html}</div>"
    assert html_to_main_text(page).split("\n\n") == sum(entries, ["Diary", *lead])


def test_density_matches_formula_and_decreases_with_links():
    base = math.log(400 / 360 * 40 + 0.2 * 400 + math.e)
    expected = 400 / 5 * math.log(400 / 40 * 5 / 2) / math.log(base)
    assert composite_density(400, 5, 40, 2, 0.2) == pytest.approx(expected)
    densities = [
        composite_density(400, 5, 80 * links, links, 0.2) for links in range(6)
    ]
    assert densities == sorted(densities, reverse=True) and densities[-1] == 0
    assert (
        composite_density(0, 0, 0, 0, 0)
        == 0
        < composite_density(9, 0, 0, 0, 0)
        < math.inf
    )


def test_additional_sections_must_meet_ancestor_density_threshold():
    rng = random.Random(1)
    first, second = (
        [generate_prose(rng, 80) for _ in range(count)] for count in (6, 1)
    )
    teasers = (
        f'<a href="/">{generate_prose(rng, 8)}</a> {generate_prose(rng, 3)}'
        for _ in range(5)
    )
    sections = (
        f"<div>{paragraphs(blocks)}</div>" for blocks in (first, teasers, second)
    )
    advert = '<div><a href="/">Buy now</a></div>'
    page = f"{menu(rng)}<div><h1>Title</h1>{advert.join(sections)}</div>"
    assert html_to_main_text(page).split("\n\n") == ["Title", *first, *second]


@pytest.mark.parametrize(
    "page, text",
    [
        ("no markup, 1 < 2 & so on", "no markup, 1 < 2 & so on"),
        (
            "\ufeff<p> a&nbsp;\t&amp;lt;\r\n&#233;&#x1F30D;&eacute &#0; </p>",
            "a &lt; é🌍é �",
        ),
        (f"<p>a&#{'9' * 5000};&#{'0' * 5000}98;</p>", "a�b"),
        ("<p><b>one<br>two<br><p>three</i></div><hr>four", "one two\n\nthree\n\nfour"),
        ("<div>one<br>two<BR/> <br>three</div>", "one two\n\nthree"),
        (
            '<script>a("</p>")</script><!-- <p>no</p> --><p>yes<style>never closed',
            "yes",
        ),
        (
            '<p>seen</p><p hidden>not this</p><p style="display: none">nor this</p>',
            "seen",
        ),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            "<article><header><h1>Own title</h1></header><p>Text</article>",
            "Own title\n\nText",
        ),
        (
            "<nav>Home</nav><article>tie one</article><article>tie two</article>",
            "tie one",
        ),
        ('<p>cut off <a href="/unfinished', "cut off"),
        ("<nav>Home</nav><div class=ad>Buy</div><footer>Imprint</footer>", ""),
        ("<nav>Home</nav><article><p>x</p></article>", "x"),
    ],
    ids=lambda value: ascii(value[:20]),
)
def test_markup_edge_cases(page, text):
    assert html_to_main_text(page) == text


@pytest.mark.parametrize(
    "bit", ["<div>", "<li><ul>", "</p>", '<a b="', "<!--", "<script ", "<"]
)
def test_pathological_html_is_parsed_in_linear_time(bit):
    assert (
        html_to_main_text("<p>" + "Kept. " * 100_000 + bit * 100_000).count("Kept.")
        == 100_000
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#;='\" x9\n", "<p>", "</p>", "<td>", "<nav>", "<a href>"]
        )
    )
)
def test_output_blocks_are_nonempty_and_whitespace_normalized(fragments):
    text = html_to_main_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_handles_null_long_and_duplicate_pages_and_conflicting_columns(spark):
    blocks = [f"Paragraph {n} \U0001f30d" for n in range(60_000)]
    rows = [(1, None), (2, ""), (None, "<p>é"), (None, "<p>é"), (3, paragraphs(blocks))]
    pages = make_df(spark, PAGES_SCHEMA, rows).selectExpr(
        "*", "0 AS text", "'x' AS n_chars", "7 AS fields"
    )
    texts = ["", "", "é", "é", "\n\n".join(blocks)]
    expected = [(row[0], text, len(text), 7) for row, text in zip(rows, texts)]
    assert_same_rows(extract_main_text(pages).drop("html"), expected)
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).collect() == []


def test_page_texts_query_extracts_every_sample_article(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
