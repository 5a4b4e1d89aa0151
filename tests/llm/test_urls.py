"""Path templates. The sites are made up for the tests."""

import pytest

from tests.helpers import to_multiset, collect_records
from tests.llm.corpus import assert_preserves_other_columns, create_corpus_df, prose
from tripflow.llm import queries
from tripflow.llm.url_templates import ALLOW, UrlRule, filter_urls

# These tests store each URL's label in the `html` column.
BAD_LABEL_CONDITION = "html = 'bad'"


def make_labelled_urls(pattern: str, label: str, n: int = 12) -> list[tuple]:
    slugs = (prose(i, 4).replace(" ", "-") for i in range(n))
    return [(0, pattern.format(n=i, slug=slug), label) for i, slug in enumerate(slugs)]


def test_unlabelled_urls_inherit_template_verdict(spark, limit_tasks):
    limit_tasks(50)
    labelled_urls = [
        *make_labelled_urls("http://a.test/de/tag/{slug}", "bad"),
        *make_labelled_urls("http://a.test/de/story/{n}.html", "good"),
        *make_labelled_urls("http://a.test/fr/tag/{slug}-x", "bad"),
        *make_labelled_urls("http://a.test/fr/story/{n}.html", "good"),
        *make_labelled_urls("http://a.test/cart/{n}", "bad"),
        *make_labelled_urls("http://b.test/cart/{n}", "good"),
        *make_labelled_urls("http://c.test/once/{n}", "bad", n=1),
    ]
    expected = {
        "http://A.test/fr/tag/brand-new?x=1": ("a.test/{de+1}/tag/*", "block"),
        "http://a.test/de/story/777.html": ("a.test/{de+1}/story/{n}.html", "allow"),
        "http://a.test/cart/778/": ("a.test/cart/{n}", "block"),
        "http://a.test/cart/999": ("a.test/cart/{n}", "allow"),
        "http://b.test/cart/779": ("b.test/cart/{n}", "allow"),
        "http://c.test/once/5": ("c.test/once/{n}", "allow"),
        "http://d.test/0a1b2c3d4e5f6a.png": ("d.test/{code}.png", "allow"),
    }
    urls_df = create_corpus_df(
        spark, "pages", labelled_urls + [(1, url) for url in expected]
    )
    result_df = filter_urls(
        urls_df, [UrlRule(ALLOW, "a.test", "/cart/999")], BAD_LABEL_CONDITION
    )
    actual = {
        row.url: (row.template, row.verdict)
        for row in collect_records(result_df)
        if row.page_id
    }
    assert actual == expected


def test_edge_case_rows(spark):
    deep_url = "http://a.test" + "/x" * 50_000
    urls_df = create_corpus_df(
        spark,
        "pages",
        [(None, url) for url in (None, "", "nonsense", deep_url, deep_url)],
    )
    result_df = filter_urls(
        urls_df.selectExpr("*", "1 AS host", "2 AS template", "3 AS verdict")
    )
    assert_preserves_other_columns(result_df)
    assert to_multiset(result_df.select("host", "template", "verdict")) == {
        ("", "/", "allow"): 3,
        ("a.test", "a.test/x/x/x/x/x/x/**", "allow"): 2,
    }


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.pii_surrogates, queries.quality_verdicts]
)
def test_query_plans_have_no_python_operators(
    spark, sample_dir, monkeypatch, capsys, query
):
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or original_write(df))
    )
    query(spark, sample_dir).explain()
    plans = capsys.readouterr().out
    assert "Scan parquet" in plans
    assert not any(
        operator in plans for operator in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
