"""Tests for site template removal using per-host subtree counts. All pages are synthetic."""

import re
from html import unescape
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    generate_text,
    read_sample_rows,
    make_df_with_conflicts,
)
from tillsight.llm import jobs
from tillsight.llm.outline import parse_outline
from tillsight.llm.site_templates import extract_article, extract_main_text

MENU_HTML = "<div><div>Home and garden</div><div>All rights kept</div></div>"


def collect_main_text(spark, pages: list[tuple]) -> list:
    ids, urls, html = zip(*pages) if pages else ((), (), ())
    columns = {"url": pa.array(urls, pa.string()), "html": pa.array(html, pa.string())}
    pages_df = make_df_with_conflicts(
        spark, page_id=pa.array(ids, pa.int64()), **columns
    )
    return extract_main_text(pages_df).collect()


def test_removes_per_host_boilerplate_without_markup_hints(big_spark):
    rng, cases = Random(10), []
    for _ in range(6):
        text = generate_text(rng, 30)
        cases += [
            (
                "https://plain.example/a",
                f"{MENU_HTML}<p>{text}</p>Loose small print",
                text,
            ),
            (
                "//user@MARKED.example:80",
                f"<article><p>{text}<p>Tell a friend</article>",
                text,
            ),
            (
                "https://copies.example/",
                "<article><p>One<p>story</article>",
                "One\n\nstory",
            ),
            (None, f"<p>{text}<p>Tell a friend", f"{text}\n\nTell a friend"),
        ]
    long_text = generate_text(rng, 60_000)
    cases += [
        ("https://other.example/", MENU_HTML, "Home and garden\n\nAll rights kept"),
        ("https://plain.example/empty", MENU_HTML, ""),
        ("https://plain.example/long", f"{MENU_HTML}<p>{long_text}", long_text),
        ("https://plain.example/null", None, ""),
        ("no address", "", ""),
    ]
    pages = [
        (page_id or None, url, html) for page_id, (url, html, _) in enumerate(cases)
    ]
    actual = collect_main_text(big_spark, [*pages, pages[1]])
    assert len(actual) == len(cases) + 1
    assert {row.page_id or 0: row.text for row in actual} == dict(
        enumerate(c[2] for c in cases)
    )
    assert {
        row.template_chars for row in actual if row.url == "https://plain.example/a"
    } == {47}
    assert_conflicting_columns_unchanged(actual)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;\n\t b&#33;<br>c<b>d<p>e", ["a & b! cd", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c --><p>a',
            ["a"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            '<div class="ad">x</div><div id="cookieBar">x</div><div class="lead">a</div>',
            ["a"],
        ),
        (
            "x<article><header><h1>T</h1></header><p>story<article>c</article>",
            ["T", "story"],
        ),
        (
            '<form><div class="with-sidebar"><h1>T</h1><p>story</p></div></form>',
            ["T", "story"],
        ),
        (
            "<div><h1>T</h1><p>a longer story</p></div><div>teaser</div>",
            ["T", "a longer story"],
        ),
        (
            '<ul><li><a href="/">Home</a></ul><p>see <a href="/">it</a> now',
            ["see it now"],
        ),
        (
            "<main><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p hidden>x</main>",
            list("abcd"),
        ),
        ("</div><![odd]>" + "<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(10),
)
def test_extract_article_selects_blocks_by_markup(html, blocks):
    assert extract_article(parse_outline(html))[0] == "\n\n".join(blocks)


def test_empty_input_returns_no_rows(spark):
    assert collect_main_text(spark, []) == []


def test_extracts_full_articles_from_sample_pages(spark, medium_dir):
    def extract_article_reference(html: str) -> str:
        blocks = re.split(
            "<p>|<h1>", html[html.index("<article>") : html.index("</article>")]
        )
        texts = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        row["page_id"]: extract_article_reference(row["html"])
        for row in read_sample_rows(medium_dir, "pages")
    }
    actual = jobs.page_texts(spark, medium_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
