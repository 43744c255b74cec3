"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import generate_text, read_rows, with_conflicting_columns
from tillwise.llm import queries
from tillwise.llm.extraction import MainTextExtractor, find_max_sum_region
from tillwise.llm.page_tokens import TAG, tokenize_page
from tillwise.llm.tables import read_table
from tillwise.runtime import create_local_dataframe

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
CHATTER = generate_text(3, 30)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
TEXT = f"Title\n{FIRST}\n{SECOND}\nEnd."
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Link number {n}</a>" for n in range(8))
    + "</ul>"
)
PLAIN_COMMENTS = (
    f"<div><h3>Comments</h3>{f'<div><b>reader</b><p>{CHATTER}</p></div>' * 6}</div>"
)

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><div id=cookieNotice><p>{CHATTER}</div><main><article>{BODY}</article>"
        f"<section class='comments'><article><p>{CHATTER * 9}</article></section></main><aside><p>{CHATTER}</aside>",
        TEXT,
    ),
    "furniture inside the article": (
        f"<article><header><h1>Title</h1></header><p>{FIRST}<div class='ad-slot'><p>Buy now</div><p>{SECOND}"
        "<form><label>Mail</label><input></form><p hidden>Secret<p>End.<footer>Share</footer></article>",
        TEXT,
    ),
    "unmarked comments after the article": (
        f"<article>{BODY}</article>{PLAIN_COMMENTS}",
        TEXT,
    ),
    "nothing but divs": (
        f"<div>{LINKS}</div><div><div>{BODY}</div>{PLAIN_COMMENTS}</div><div>All rights</div>",
        TEXT,
    ),
    "title above the body": (
        f"<div>{LINKS}</div><div>{BODY.replace('</h1>', '</h1><div>')}</div></div>{LINKS}",
        TEXT,
    ),
    "a div for each block": (
        f"<div>{LINKS}</div><div>{BODY.replace('p>', 'div>')}</div><div>All rights</div>",
        TEXT,
    ),
    "table layout": (
        f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>All rights</table>",
        TEXT,
    ),
    "wrapped in a form": (
        f"<body class='has-sidebar'><form>{LINKS}<article>{BODY}</article></form>",
        TEXT,
    ),
    "wrapper named after the sidebar": (
        f"<div class='content-sidebar-wrap'><article>{BODY}</article><div class=sidebar><p>{CHATTER}</div></div>",
        TEXT,
    ),
    "article open for comments": (
        f"<article class='post comments-open'>{BODY}<div class=share>Share</div></article>"
        f"<div class=comments><article><p>{CHATTER * 20}</article></div><div>All rights</div>",
        TEXT,
    ),
    "brief and wrapped twice": (
        "<div id=nav-wrap><div class=widget><article>Brief</article></div></div>",
        "Brief",
    ),
    "untitled wrapped article": (
        f"<div id=sidebar-wrap><article>{FIRST}</article></div><div>{CHATTER}</div>",
        FIRST,
    ),
    "divs wrapped in a form": (
        f"<form><div>{LINKS}</div><div>{BODY}</div><div>All rights</div></form>",
        TEXT,
    ),
    "untitled divs wrapped in a form": (
        f"<form><div>{FIRST}</div><div>{SECOND}</div></form>",
        f"{FIRST}\n{SECOND}",
    ),
    "marked body below the title": (
        f"<article>{BODY.replace('</h1>', '</h1><div class=widget>')}</article>",
        TEXT,
    ),
    "long comment beside the article": (
        f"<article>{BODY}</article><div class=comment><p>{CHATTER * 99}</div>",
        TEXT,
    ),
    "comments as articles": (
        f"<div>{BODY}</div><div id=comments><article><p>{CHATTER * 9}</article></div>",
        TEXT,
    ),
    "only a notice": (
        "<div class=cookie>We use cookies</div><form><label>Mail</label></form>",
        "",
    ),
    "inline markup and references": (
        "<ARTICLE><P title='a>b'>  un<b>bro</b>ken\n <a href=x>link</a> &lt;p&gt; &eacute;&#x1F600;&nbsp;1 < 2<br>Next"
        "<!-- <p>no --><script>document.write('</p>no')</script><ul><li>One<li>Two</ul></ARTICLE>",
        "unbroken link <p> é😀 1 < 2\nNext\nOne\nTwo",
    ),
    "only furniture": (
        f"<title>No</title><nav>{LINKS}</nav><footer>All rights</footer>",
        "",
    ),
    "plain text": ("Just  words", "Just words"),
    "cut off": ("<p>Kept<script>never closed", "Kept"),
    "endless number": (f"<p>a &#{'9' * 5000}; b", "a \ufffd b"),
    "very long": (f"<article>{f'<p>{FIRST}' * 5000}", "\n".join([FIRST] * 5000)),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("trained_on", ["given", "empty"])
def test_extracts_main_text_from_each_layout(spark, corpora, trained_on):
    extractor = MainTextExtractor.fit(read_table(spark, corpora[trained_on], "pages"))
    pages = create_local_dataframe(
        spark,
        [(name, page) for name, (page, _) in LAYOUTS.items()],
        "name string, html string",
    )
    actual = extractor.extract(with_conflicting_columns(pages, ["text"]))
    assert dict(actual.select("name", "text").collect()) == {
        name: text for name, (_, text) in LAYOUTS.items()
    }
    assert all(
        (extractor.weight(kind) < 0) == (kind[1] == TAG)
        for kind in extractor.seen
        if len(kind) == 3
    )


def test_extracts_article_text_from_every_page(spark, corpus):
    def extract_article(page: str | None) -> str:
        match = re.search("<article>(.*)</article>", page or "", re.DOTALL)
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", match[1] if match else "")
        )
        return "\n".join(filter(None, blocks))

    pages = read_rows(corpus, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sorted(
        map(tuple, queries.html_extraction(spark, corpus).collect()), key=str
    ) == sorted(expected, key=str)


def test_supervised_fit_changes_weights(spark):
    template = "<div><p>{}</p><blockquote>Read our other stories</blockquote></div>"
    rows = [
        (template.format(generate_text(n, 50)), generate_text(n, 50)) for n in range(80)
    ] + [(template, None)]
    train_df = create_local_dataframe(spark, rows, "html string, wanted string")
    test_df = create_local_dataframe(spark, [(template.format(FIRST),)], "html string")
    assert (
        MainTextExtractor.fit(train_df, main_text="wanted")
        .extract(test_df)
        .first()
        .text
        == FIRST
    )
    assert (
        MainTextExtractor.fit(train_df).extract(test_df).first().text
        == f"{FIRST}\nRead our other stories"
    )


@pytest.mark.parametrize(
    "marked",
    ["<div class=notice>{}</div>", "<aside><p>{}</p></aside>", "<form>{}</form>"],
)
def test_supervised_fit_retains_boilerplate_labeled_as_main_text(spark, marked):
    template = f"<nav>{LINKS}</nav><article><p>{FIRST}</p>{marked}<div class=ad>Buy now</div><p>{SECOND}</p></article>"
    rows = [
        (
            template.format(generate_text(n, 20)),
            f"{FIRST}\n{generate_text(n, 20)}\n{SECOND}",
        )
        for n in range(10, 30)
    ]
    train_df = create_local_dataframe(spark, rows, "html string, wanted string")
    test_df = create_local_dataframe(
        spark, [(template.format(CHATTER),)], "html string"
    )
    supervised_extractor = MainTextExtractor.fit(train_df, main_text="wanted")
    assert (
        supervised_extractor.extract(test_df).first().text
        == f"{FIRST}\n{CHATTER}\n{SECOND}"
    )
    assert (
        MainTextExtractor.fit(train_df).extract(test_df).first().text
        == f"{FIRST}\n{SECOND}"
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_region_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for start in range(len(scores) + 1)
        for stop in range(start, len(scores) + 1)
    ]
    assert sum(scores[find_max_sum_region(scores)]) == max(sums)


@pytest.mark.parametrize(
    "piece",
    ["<", "<a b='", '<a b="', "<!--", "<script>", "<div>", "</b>", "<p><b>", "<a ="],
)
def test_tokenizes_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    tokenize_page(piece * 40_000)
    assert time.process_time() - start_time < 5
