"""Tests for main text extraction from HTML. The pages are synthetic, and many are deliberately malformed."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm import queries
from offerlens.llm.containers import parse_page
from offerlens.llm.html_extraction import extract_main_text
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows, load

BOILERPLATE_HTML = """<html><head><title>Title</title><style>p{}</style><script>var a="</p>"</script></head>
<body class="single has-sidebar"><header><h1>Site</h1><p>Motto</p></header><div id="cookieNotice">We use cookies.</div>
<ul><li><a href=/a>Home</a><li><a href=/b>About</a></ul><div class="wrap with-sidebar">%s
<aside><p>In the margin.</p></aside><section id=comments><article><p>A comment that is a good deal longer than the
story that it comments on, as they tend to be.</p></article></section></div><footer>&copy; Us</footer>"""
FRAGMENTS = [
    *re.findall("<[^>]*>|[^<]+", BOILERPLATE_HTML),
    "<",
    "&#",
    "<p/>",
    "<span hidden>",
]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    )


@pytest.mark.parametrize(
    "story",
    [
        "<article><h1>Head</h1><p>One &amp; two</p><p>Three\n &nbsp;fo<b>ur</b></p></article>",
        "<article><header><h1>Head</h1><p>By me</p></header><p><b>One &#38; two<br><p>Three four</article>",
        '<div class="post-17"><h1>Head</h1><div class=text><p>One & two<p class=ad>Buy<p>Three four</div></div>',
        "<main><h1>Head</h1><div>One &amp; two</div><form><p>Your mail<input></form>Three <a href=x>four</a></main>",
        "<div class=x><h2>Head</h2>One &amp; two<div class=advert>Buy</div><p>Three <span hidden>no</span>four</div>",
        "<div><div class=part><h2>Head</h2><p>One &amp; two</p></div><div class=part>Three four</div></div>",
        '<div class="content sidebar-right"><h1>Head</h1><p>One & two<p>Three four</div><p class=sidebar-right>No</p>',
        '<article class="category-social tag-ads"><h2>Head</h2><p>One & two<p>Three four<video>No</video></article>',
        "<div class=layout-sidebar><main><h2>Head</h2><p>One & two<p>Three four</main><p>No</div><div>Nor</div>",
    ],
)
def test_extracts_article_from_boilerplate(story):
    assert (
        parse_page(BOILERPLATE_HTML % story).article([])[1]
        == "Head\nOne & two\nThree four"
    )


@pytest.mark.parametrize("tag", ["div", "td"])
def test_merges_article_split_across_classless_containers(spark, tag):
    first, second = "a" * 600, "b" * 400
    parts = [
        "<p>Lead</p>",
        f"<h1>Head</h1><p>{first}</p>",
        "<h3>More</h3><ul>" + "<li><a href=/x>Another story</a></li>" * 5 + "</ul>",
        f"<p>{second}</p><nav>{'<a href=/x>Next page</a>' * 200}</nav>",
        "<p><a href=/x>Back to all stories</a></p>",
    ]
    inner_html = "".join(f"<{tag}>{part}</{tag}>" for part in parts)
    page = (
        f"<body><div class=post>{inner_html}<{tag} role=banner><p>Buy</p></{tag}></div>"
    )
    result = extract_main_text(
        pages(spark, [(page_id, "http://a.example", page) for page_id in range(2)])
    )
    expected = f"Lead\nHead\n{first}\n{second}", f"html>body>div.post>{tag}", True
    assert_same_rows(result.select("text", "path", "by_consensus"), [expected] * 2)


def test_excludes_hidden_container_matching_article_path():
    page = parse_page(
        "<body><div><div>One</div><div>Two</div></div><div hidden><div>No</div></div>"
    )
    assert page.article(["html>body>div>div"])[1] == "One\nTwo"


def test_extracts_article_from_page_wrapped_in_form():
    assert (
        parse_page("<body><form><nav>Menu</nav><div><p>Story</p></div></form>").article(
            []
        )[1]
        == "Story"
    )


def test_path_normalizes_post_ids_and_ignores_topic_classes():
    classes = [
        "post post-1 category-sport tag-ads",
        "tag-rain post post-234 category-weather",
    ]
    paths = {
        parse_page(f'<body><div class="{names}"><p>Story</div>').best().path
        for names in classes
    }
    assert paths == {"html>body>div.post.post-0"}


def test_ignores_broader_consensus_path_from_another_template():
    page = parse_page(
        "<body><div class=a>Something else</div><div class=b><p>The story, at some length.</p></div>"
    )
    assert page.article(["html>body", "html>body>div.b"]) == (
        "html>body>div.b",
        "The story, at some length.",
    )


def test_host_consensus_overrides_per_page_best_path(spark):
    def make_page(number, story, replies):
        return f'<body><div class="k{number} left"><p>{story}</p></div><div class="right"><p>{replies}</p></div>'

    story = "A story of some length."
    reply = "A reply."
    rows = [
        (i, f"https://WWW.a.example:80/{i}", make_page(i, story, reply))
        for i in range(9)
    ]
    misleading_page = make_page(99, "Short.", reply * 9)
    rows += [
        (10, "http://a.example/x", misleading_page),
        (11, "http://b.example", misleading_page),
    ]
    rows += [(12, "//a.example", "<p>Odd")]
    actual = {
        row.page_id: (row.text, row.by_consensus)
        for row in extract_main_text(pages(spark, rows)).collect()
    }
    expected_outliers = {
        10: ("Short.", True),
        11: (reply * 9, False),
        12: ("Odd", False),
    }
    assert actual == dict.fromkeys(range(9), (story, True)) | expected_outliers


def test_handles_edge_cases(spark):
    cases = [
        (1, None, "Bare 🙂 text", "Bare 🙂 text"),
        (2, "not a url", None, ""),
        (None, "http://a.example", "", ""),
        (4, "http://a.example", "<script>never closed <p>x", ""),
        (5, "http://b.example", f"<p>&#{'9' * 5000}; &#xD800;<b class='cut", "� �"),
        *[
            (
                6,
                "http://c.example",
                "<div>" + "<p>line</p>" * 30_000,
                "\n".join(["line"] * 30_000),
            )
        ]
        * 2,
    ]
    result = extract_main_text(pages(spark, [case[:3] for case in cases])).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_same_rows(
        result, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )
    assert extract_main_text(pages(spark, [])).collect() == []


def test_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for page in load(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        expected.append((page["page_id"], "\n".join(filter(None, lines))))
    assert_same_rows(
        queries.extract_articles(spark, sample_dir).select("page_id", "text"), expected
    )


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40))
def test_parses_arbitrary_markup_without_error(fragments):
    text = parse_page("".join(fragments)).article(["html>body"])[1]
    assert "\n\n" not in text and "  " not in text


@pytest.mark.parametrize(
    "piece", ["<div>x", "<p><b>x", "<div class=a><aside>", "</div>"]
)
def test_deep_nesting_takes_linear_time(piece):
    start_time = time.process_time()
    parse_page(piece * 20_000).article([])
    assert time.process_time() - start_time < 5
