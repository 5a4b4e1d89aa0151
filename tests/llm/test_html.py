"""Templates and main text. The sites and the broken markup are made up for the tests."""

import pytest

from tests.helpers import to_multiset, collect_records
from tests.llm.corpus import assert_preserves_other_columns, create_corpus_df, prose
from tripflow.llm.html_pages import parse_page
from tripflow.llm.html_templates import infer_templates, extract_main_text

SHARED_LINE = "A line that half of the articles quote."


def make_paragraphs(n: int) -> list[str]:
    unique_paragraphs = [
        prose(10 * n + i, 3 if n == 0 else 60) for i in range(1 + n % 3)
    ]
    return unique_paragraphs + [SHARED_LINE] * (n % 2)


def make_page_without_hints(n: int) -> str:
    """Build a page with no semantic tags or classes. Page 0's teaser is longer than its article."""
    body = "".join(f"<p>{text}</p>" for text in make_paragraphs(n))
    return (
        f'<div class="a">Welcome to our site</div><div class="b">{prose(-n, 12)}</div>'
        f'<div class="c" id="post-{n}"><h1>Title {n}</h1>{body}<p>Tell your friends!</p></div>'
        f'<div class="d">{prose(999, 300)}</div>'
    )


def extract_texts(spark, pages: list[tuple]) -> list[str]:
    pages_df = create_corpus_df(
        spark, "pages", [(n, *page) for n, page in enumerate(pages)]
    )
    return [row.text for row in sorted(collect_records(extract_main_text(pages_df)))]


def test_removes_template_without_markup_hints(spark, limit_tasks):
    limit_tasks(50)
    pages = [(f"http://a.test/{n}", make_page_without_hints(n)) for n in range(12)]
    expected = ["\n".join([f"Title {n}", *make_paragraphs(n)]) for n in range(12)]
    assert extract_texts(spark, pages) == expected


def test_extracts_article_from_single_and_duplicate_pages(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><script>a = "</p>" < 1</script></head>
        <body class="has-sidebar"><header>Site</header><nav><a href="/">Home</a></nav>
        <div class="cookie-notice">Cookies</div><div class="ad">Advert {}</div>
        <article><header><h1>Caf&eacute;  &amp; bar</h1></header><!-- <p>hidden</p> -->
        <p title="a>b"><b>One<i>word</i>,\n a <a href="x">link</a>&nbsp;&lt;p&gt; 1 < 2<br>
        <p>Two<button>Like</button><ul><li>a<li>b</ul><p hidden>unseen</p>
        <form><p>Sign up</p></form><section id="comments"><p>First!</p></section></article>
        <aside>More</aside><footer>&copy; us"""
    pages = [("http://a.test/", page), *[("http://b.test/", page)] * 6]
    pages += [("http://c.test/", page.format(n)) for n in range(6)]
    assert set(extract_texts(spark, pages)) == {
        "Café & bar\nOneword, a link <p> 1 < 2\nTwo\na\nb"
    }


def test_infers_nested_equivalence_classes_and_rejects_unordered_ones(spark):
    def make_page(n: int) -> str:
        items = "<li><h3>Price</h3></li>" * (n % 3 + 1)
        unordered_tags = ["<h5>x</h5><h6>y</h6>", "<h6>y</h6><h5>x</h5>", ""][n % 3]
        return f"<main><ol>{items}</ol></main>{unordered_tags}<!-- {n} -->"

    pages_df = create_corpus_df(
        spark, "pages", [(n, "http://a.test/", make_page(n)) for n in range(12)]
    )
    tokens_df = infer_templates(pages_df).selectExpr(
        "vector.hash", "parent.hash AS parent"
    )
    ((inner, inner_parent), n_inner), ((outer, outer_parent), n_outer) = to_multiset(
        tokens_df
    ).most_common()
    assert (n_inner, n_outer, inner_parent, outer_parent) == (3, 2, outer, None)


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    expected_by_html = {
        None: "",
        "": "",
        "plain": "plain",
        "<p>a<b": "a",
        f"<p>{long_text}": long_text,
    }
    pages_df = create_corpus_df(
        spark, "pages", [(None, None, html) for html in [*expected_by_html] * 2]
    )
    result_df = extract_main_text(
        pages_df.selectExpr("*", "1 AS text", "2 AS _template")
    )
    assert_preserves_other_columns(result_df)
    assert to_multiset(result_df.select("html", "text")) == to_multiset(
        [*expected_by_html.items()] * 2
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "</div>", "<a ", '<a b="', "<!--", "<script "]
)
def test_parses_long_malformed_markup_in_one_pass(piece):
    assert [node.text for node in parse_page("text" + piece * 20_000) if node.text] == [
        "text"
    ]
