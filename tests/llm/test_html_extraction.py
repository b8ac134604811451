import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from repocensus.llm.html_extraction import extract_main_text, select_host_paths
from repocensus.llm.html_outline import Outline
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, settings
from tests.llm.corpora import make_df

ARTICLE_TEXT = "A story that is long enough to stand out from whatever surrounds it."


def pages(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def main_text(html):
    outline = Outline(html)
    return outline.text_at(outline.best().path)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("", ""),
        ("just text", "just text"),
        ("<p>a &amp; b &lt;i&gt; &#233;&#x1F600; &copy &am</p>", "a & b <i> é😀 © &am"),
        ("<p> a \n\t b&nbsp;</p><p></p><p>c<b>d</b> <i>e</i>", "a b\ncd e"),
        (
            "<article><h1>T</h1><p><b>open<br><p>next</article><footer>f",
            "T\nopen\nnext",
        ),
        (
            "<title>t</title><style>p{}</style><SCRIPT>'</p>'</script><!-- <p>x</p> --><p>1 < 2 > 0",
            "1 < 2 > 0",
        ),
        ('<p title="a > b" lang=it\'s>text</p><p>cut <a href="', "text\ncut"),
        ("<p>kept<script>never closed <p>x", "kept"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\nb\nc\nd"),
        (
            "<article><p>a</p><div class='ad-slot'><p>buy</div><aside>x</aside><p hidden>y<p>b</article>",
            "a\nb",
        ),
        (
            f"<article>a<form><input>Sign up</form></article><div id=userComments><article>{ARTICLE_TEXT}</article></div>",
            "a",
        ),
        (
            f"<header>s</header><article><header><h1>T</h1></header><div><p>{ARTICLE_TEXT}</div></article>",
            f"T\n{ARTICLE_TEXT}",
        ),
        (
            f"<div>ab</div><div class=post><h1>T</h1><div class=body><p>{ARTICLE_TEXT}</div></div>",
            f"T\n{ARTICLE_TEXT}",
        ),
        (
            f"<div class=site-header>s</div><div><div class=post-header><h1>T</h1></div>{ARTICLE_TEXT}</div>",
            f"T\n{ARTICLE_TEXT}",
        ),
        (
            f"<div><a href=1>{ARTICLE_TEXT}</a><a href=2>{ARTICLE_TEXT}</a></div><div class=x>short <a>one</a></div>",
            "short one",
        ),
        ("<div class='has-sidebar'><div class='shadow loaded'>a</div></div>", "a"),
        ("<form><nav>n</nav><article>a</article></form>", "a"),
        (
            "<div class=sidebar-layout><main>a</main><div class=sidebar>b</div></div>",
            "a",
        ),
        ("<nav>only a menu</nav>", ""),
        pytest.param("<div>" * 30_000 + "deep", "deep", id="deep"),
        pytest.param("<p>a" + '<a b="' * 50_000, "a", id="unclosed"),
    ],
)
def test_extracts_main_text_from_single_page(html, expected):
    assert main_text(html) == expected


_MARKUP = "<div> </div> <p> </p> <article> </article> <main> <form> <nav> </nav> <a> <td> <h1> < > &amp x <!-- --> '"


@given(
    st.lists(st.sampled_from([*_MARKUP.split(), " ", "\n"]), max_size=30).map("".join)
)
def test_output_lines_are_non_empty_and_whitespace_normalised(html):
    assert all(
        line == " ".join(line.split()) != "" for line in main_text(html).splitlines()
    )


@pytest.mark.parametrize("session", [{}, LARGE_DATA_CONF])
def test_host_consensus_overrides_per_page_heuristic(spark, session):
    def make_html(i, content):
        return f"<div class='c{i} box'>{content}</div><div class=zz>An unmarked offer.</div>"

    assert main_text(make_html(1, "Hi")) == "An unmarked offer."
    rows = [
        (i, f"http://site.example/{i}", make_html(i, ARTICLE_TEXT * 3))
        for i in range(12)
    ]
    expected = [(i, ARTICLE_TEXT * 3, True) for i in range(12)]
    for row, *expected_values in [
        ((20, "HTTPS://me@www.Site.example:80/x", make_html(77, "Hi")), "Hi", True),
        ((21, "http://site.example?empty", make_html(78, "")), "", True),
        (
            (22, "http://site.example/long", make_html(79, "<p>é" * 100_000)),
            "\n".join("é" * 100_000),
            True,
        ),
        (
            (23, "http://site.example/other", "<main>Another layout</main>"),
            "Another layout",
            False,
        ),
        (
            (24, "http://elsewhere.example/", make_html(1, "Hi")),
            "An unmarked offer.",
            False,
        ),
        ((25, None, "<p>No address"), "No address", False),
        ((25, None, "<p>No address"), "No address", False),
        ((26, "http://site.example/null", None), "", False),
    ]:
        rows.append(row)
        expected.append((row[0], *expected_values))
    with settings(spark, session):
        actual = extract_main_text(
            pages(spark, [*rows, (None, None, "no id")])
        ).collect()
    assert_same_rows(
        [(row.page_id, row.text, row.by_consensus) for row in actual], expected
    )
    assert all(row.n_chars == len(row.text) for row in actual)


def test_selects_multiple_paths_per_host_and_breaks_ties_by_name(spark):
    layouts = ["main"] * 3 + ["section", "article"] * 2 + ["div"]
    rows = [
        (i, "http://site.example/", f"<{tag}>{ARTICLE_TEXT}")
        for i, tag in enumerate(layouts)
    ]
    assert_same_rows(
        select_host_paths(pages(spark, rows)),
        [("site.example", ["body>main", "body>article", "body>section"])],
    )


def test_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
