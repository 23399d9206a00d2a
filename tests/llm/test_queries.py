"""Queries over a sample corpus match their equivalent SQL or are accurate on held-out rows."""

import html
import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest

from cartlake.cli import build_parser
from cartlake.jobs import equivalent_sql
from cartlake.llm import queries
from cartlake.llm.__main__ import QUERIES
from tests.llm.support import write_corpus
from tests.support import assert_same_table, run_sql

# Suffix of each query's SQL file. Files with a suffix cover only a subset of the columns.
SQL_SUFFIX_BY_QUERY = {
    queries.similar_documents: "",
    queries.benchmark_overlap: "",
    queries.document_quality: "_statistics",
    queries.language_scores: "_unigram",
    queries.url_verdicts: "_rules",
}


def run_queries_concurrently(spark, data_dir):
    """Run all queries concurrently, since a single query on so few rows leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        submit_query = partial(
            pool.submit, lambda query: query(spark, str(data_dir)).toArrow()
        )
        return {query: submit_query(query) for query in QUERIES}


@pytest.fixture(scope="module")
def results(spark, shop_tables):
    return run_queries_concurrently(spark, shop_tables)


@pytest.fixture(scope="module")
def empty_results(spark, tmp_path_factory):
    return run_queries_concurrently(
        spark, write_corpus(tmp_path_factory.mktemp("nothing"))
    )


def get_labelled_results(results, query, data_dir):
    labels = pq.read_table(data_dir / "labels.parquet").to_pandas()
    return results[query].result().to_pandas().merge(labels, on="doc_id")


@pytest.mark.parametrize("query", SQL_SUFFIX_BY_QUERY)
def test_query_matches_equivalent_sql(results, shop_tables, query):
    expected = run_sql(equivalent_sql(query, SQL_SUFFIX_BY_QUERY[query]), shop_tables)
    assert_same_table(results[query].result().select(expected.column_names), expected)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows_and_same_columns(results, empty_results, query):
    empty_table = empty_results[query].result()
    assert (empty_table.num_rows, empty_table.column_names) == (
        0,
        results[query].result().column_names,
    )


def test_source_mix_upsamples_by_50_percent_and_meets_targets(results):
    mix = results[queries.source_mix].result().to_pandas()
    sources = mix.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "sum"}
    )
    assert sources["target"].sum() == pytest.approx(1.5 * sources["size"].sum())
    assert sources["taken"].tolist() == pytest.approx(
        sources["target"].tolist(), rel=0.005
    )
    assert (mix["taken"] <= 2 * mix["size"]).all()


def test_quality_predictions_match_labels(results, shop_tables):
    rows = get_labelled_results(results, queries.document_quality, shop_tables).query(
        "not base_failed"
    )
    assert (rows["kept"] == rows["quality"]).mean() > 0.95


def test_detects_toxicity_in_held_out_documents(spark, larger_shop_tables):
    scores = (
        queries.toxicity_scores(spark, str(larger_shop_tables))
        .where("held_out")
        .toPandas()
    )
    rows = scores.merge(
        pq.read_table(larger_shop_tables / "labels.parquet").to_pandas()
    )
    assert rows.query("toxic == 1")["predicted"].mean() > 0.9
    assert rows.query("toxic == 0")["predicted"].mean() < 0.01


def test_main_texts_match_sample_page_articles(results, shop_tables):
    def extract_article_text(page_html):
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    pages = pq.read_table(shop_tables / "pages.parquet").to_pylist()
    extracted = results[queries.main_texts].result().to_pylist()
    actual = {row["page_id"]: row["text"] for row in extracted}
    assert actual == {
        page["page_id"]: extract_article_text(page["html"]) for page in pages
    }


def test_cli_help_lists_every_query():
    help_text = build_parser({query.__name__: query for query in QUERIES}).format_help()
    assert all(query.__name__ in help_text for query in QUERIES)
