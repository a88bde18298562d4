"""Tests for HTML main-text extraction. All pages, including their comments and adverts, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.llm.html_text import extract_main_text, parse_main_text
from tests.llm.corpus import assert_rows, generate_text

FIRST, SECOND, THIRD, NOISE = (
    generate_text(seed, 20) + ", and so on, at length." for seed in range(4)
)
ARTICLE_HTML = f"<p>{FIRST}</p><p>{SECOND}</p>"
LINK_LIST_HTML = "<ul>" + f"<li><a href='/x'>{NOISE}</a>" * 4 + "</ul>"
BOILERPLATE_HTML = f"<p>{NOISE}</p>" * 9


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{NOISE}</header><nav>{LINK_LIST_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE_HTML}</aside><footer>f",
        f"<div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div><div>All rights reserved</div>",
        f"<div class=post>{ARTICLE_HTML}</div><div id='readerComments'><div class=comment-body>{BOILERPLATE_HTML}</div></div>",
        f"<article><p>{FIRST}<div class='ad slot'>{NOISE}</div><form>{BOILERPLATE_HTML}</form>{LINK_LIST_HTML}<p>{SECOND}</article>",
        f"<body class=has-sidebar><form><div class=with-sidebar><main>{ARTICLE_HTML}</main></div></form>",
        f"<div class='tag-social content-with-ads'>{ARTICLE_HTML}</div><p>Copyright 2024, Made-Up Media</p>",
        f"<table><tr><td>{LINK_LIST_HTML}<td>{FIRST}<br><br>{SECOND}<tr><td><a href=/>Home</a></table>",
        f"<div><div class=part><p>{FIRST}</div><div role=dialog>{NOISE}</div><div class=part><p>{SECOND}</div></div>",
        f"<title>{NOISE}</title><script>a='</p><p>{NOISE}'</SCRIPT><!-- <p>{NOISE} -->{ARTICLE_HTML}<style>{NOISE}",
        f"<div>{ARTICLE_HTML}<p hidden>{NOISE}<p style='display: none'>{NOISE}<p><button>Share <b>this</b></button></div>",
        f"<main><article>{ARTICLE_HTML}</article><section><h3>Replies</h3>{f'<article><p>{NOISE}</article>' * 9}</section>",
        f"<div>{ARTICLE_HTML}</div><div><div><h3>12 comments</h3></div><div>{BOILERPLATE_HTML}</div></div>",
        f"<article>{ARTICLE_HTML}<section><h2>Comments (9)</h2>{BOILERPLATE_HTML}</section><div><h4>Related posts</h4>{NOISE}</div>",
        f"<div id=topnav>{BOILERPLATE_HTML}</div><div>{ARTICLE_HTML}<p class=cookiebar>{NOISE}<div id=commentlist>{BOILERPLATE_HTML}</div>",
        f"<article>{ARTICLE_HTML}<h2>Comments</h2>{NOISE}<h3>A reader</h3>{BOILERPLATE_HTML}</article>",
        f"<div>{ARTICLE_HTML}</div><h3>9 replies</h3><div>{BOILERPLATE_HTML}</div><h3>Leave a reply</h3><p>{NOISE}",
        f"<div>{ARTICLE_HTML}</div><div><h3>Kommentare (9)</h3>{BOILERPLATE_HTML}</div><div><h3>1 comentario</h3>{BOILERPLATE_HTML}</div>",
        f"<div>{ARTICLE_HTML}<p class=werbung>{NOISE}</div><div id=commentaires>{BOILERPLATE_HTML}</div>",
    ],
)
def test_extracts_only_article_text(page):
    assert parse_main_text(page) == f"{FIRST}\n{SECOND}"


def test_keeps_all_article_blocks_in_order_regardless_of_length():
    page = (
        f"<article><header><h1>Title</h1></header><section>{ARTICLE_HTML}</section><section><h2 id=related-work>Next</h2>"
        f"<ul><li>one<li>two</ul><blockquote><p>{THIRD}</blockquote>loose<p>See <a href=x>this long link</a></section>"
    )
    expected = [
        "Title",
        FIRST,
        SECOND,
        "Next",
        "one",
        "two",
        THIRD,
        "loose",
        "See this long link",
    ]
    assert parse_main_text(page).split("\n") == expected


@pytest.mark.parametrize(
    "page",
    [
        "<div class=post><div class=post-header><h1>Title</h1></div><div class=post-body>{}<p>Last</div></div>",
        "<header><h1>Site</h1></header><main><header><h1>Title</h1></header><div>{}</div><p>Last</main>",
        "<main><h1>Title</h1><div><div>{}</div></div><ul><li>Last</ul></main><div>All rights reserved</div>",
        "<div><h1>Title</h1><section>{}</section><section><p>Last</section></div>",
        "<body class=single-post><h1>Title</h1><div class=text>{}<p>Last</div><div>All rights reserved</div>",
    ],
)
def test_keeps_headline_and_short_final_block_of_long_article(page):
    assert parse_main_text(page.format(ARTICLE_HTML * 9)).split("\n") == [
        "Title",
        *[FIRST, SECOND] * 9,
        "Last",
    ]


def test_keeps_article_content_that_resembles_boilerplate():
    page = (
        f"<article><h1>Comments</h1>{ARTICLE_HTML}<pre>x = 1 <span class='token comment'># one</span></pre>"
        "<table><tr class=header><th>Year<tr><td>2020</table><div class=commentary><h2>Comments on style</h2>Be brief"
    )
    expected = [
        "Comments",
        FIRST,
        SECOND,
        "x = 1 # one",
        "Year",
        "2020",
        "Comments on style",
        "Be brief",
    ]
    assert parse_main_text(page).split("\n") == expected


def test_unwrapped_related_posts_section_ends_at_same_level_heading():
    page = f"<article>{ARTICLE_HTML}<h2>Related posts</h2><h3>Elsewhere</h3><p>{NOISE}<h2>Next</h2><p>{THIRD}"
    assert parse_main_text(page).split("\n") == [FIRST, SECOND, "Next", THIRD]


@pytest.mark.parametrize("notice", ["", f"<div class=notice><p>{NOISE}</div>"])
def test_keeps_article_body_after_comment_count_heading(notice):
    page = f"<article>{notice}<h1>Why?</h1><h4>3 comments</h4>{ARTICLE_HTML}</article>"
    assert parse_main_text(page).split("\n") == ["Why?", FIRST, SECOND]


def test_keeps_short_blocks_between_article_sections():
    page = f"<h1>Title</h1><div>Lead</div><div>{ARTICLE_HTML * 9}</div><p>Then:<div>{ARTICLE_HTML * 3}</div><div>All rights reserved"
    assert parse_main_text(page).split("\n") == [
        "Title",
        "Lead",
        *[FIRST, SECOND] * 9,
        "Then:",
        *[FIRST, SECOND] * 3,
    ]


def test_treats_articles_nested_in_main_article_as_comments():
    assert (
        parse_main_text(
            f"<article><h1>Title</h1><p>Brief.<section><article>{BOILERPLATE_HTML}</article>"
        )
        == "Title\nBrief."
    )


def test_prefers_short_article_over_longer_unmarked_boilerplate():
    assert (
        parse_main_text(
            f"<article><h1>Title</h1><p>Brief.</article><div>{BOILERPLATE_HTML * 3}</div>"
        )
        == "Title\nBrief."
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<P title='a > b'> caf&eacute; &#x1F600;\n\t&amp;lt; 1 < 2 <b>bo</b>ld &lt;i&gt; </P>"
    assert parse_main_text(page) == "café \U0001f600 &lt; 1 < 2 bold <i>"


@pytest.mark.parametrize(
    "opening", ["<div>x", "<ul><li>x", "<blockquote>x", "<b>x</p>", "<p a='", "<div>."]
)
def test_parses_deeply_nested_and_malformed_html_in_linear_time(opening):
    assert len(parse_main_text(opening * 40_000)) <= 80_000


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([*"<>/'= ;épa", "!--", "svg", "nav", "&#", "9" * 5000]))
)
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(fragments):
    text = parse_main_text("".join(fragments))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_preserves_rows_for_null_empty_long_and_duplicate_pages(spark):
    long_text = generate_text(1, 50_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>menu</nav>", ""),
        (f"<p>{long_text}", long_text),
        ("bare", "bare"),
        ("bare", "bare"),
    ]
    cases += [(f"a&#{'9' * 5000};&#xD800;", "a��")]
    assert_rows(
        extract_main_text(
            spark.createDataFrame([case[:1] for case in cases], "html string")
        ),
        cases,
    )
