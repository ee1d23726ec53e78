"""Tests for the built-in jobs, run against the sample tables."""

import hashlib
import html
import re
import zlib

import pytest

from quartier.llm import queries, queries_sql
from quartier.llm.__main__ import main
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import collect_by_id

SQL_BY_QUERY = {
    queries.benchmark_decontamination: queries_sql.CONTAMINATION_SQL,
    queries.ngram_jaccard_join: queries_sql.NEAR_DUPLICATES_SQL,
    queries.exact_dedup: queries_sql.EXACT_DEDUP_SQL,
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP_SQL,
}


@pytest.fixture(scope="module")
def texts(spark, medium_dir):
    return collect_by_id(queries.read_table(spark, medium_dir), "text")


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_job_matches_reference_sql(spark, medium_dir, job):
    assert_same_rows(job(spark, medium_dir), run_sql(SQL_BY_QUERY[job], medium_dir))


def test_pseudonymization_replaces_all_pii_and_leaves_other_documents_unchanged(
    spark, medium_dir, texts, configure
):
    pii_pattern = re.compile(
        r"\S+@\S+|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\d+\.\d+\.\d+\.\d+"
    )
    masked = collect_by_id(queries.pii_pseudonyms(spark, medium_dir), "text")
    for doc_id, text in texts.items():
        pii_values = pii_pattern.findall(text)
        assert (
            not any(value in masked[doc_id] for value in pii_values)
            if pii_values
            else masked[doc_id] == text
        )
    configure({queries.SECRET_CONF_KEY: "made up for the test"})
    assert collect_by_id(queries.pii_pseudonyms(spark, medium_dir), "text") != masked


def test_html_extraction_returns_article_text(spark, large_dir):
    expected = {}
    for page in queries.read_table(spark, large_dir, "pages").collect():
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page.page_id] = (page.page_id, page.url, text, len(text))
    assert {
        row.page_id: row for row in queries.html_extraction(spark, large_dir).collect()
    } == expected


def test_mixing_preserves_token_count_and_rebalances_sources(spark, medium_dir):
    documents = queries.read_table(spark, medium_dir).toPandas()
    before = documents.text.str.split().str.len().groupby(documents.source).sum()
    after = (
        queries.temperature_mixing(spark, medium_dir)
        .toPandas()
        .groupby("source")
        .n_tokens.sum()
    )
    assert (
        after.sum() == pytest.approx(before.sum(), rel=0.05)
        and after.std() < 0.6 * before.std()
    )


def test_quality_classifier_scores_every_document(spark, medium_dir, texts):
    keep_flags = collect_by_id(queries.quality_classifier(spark, medium_dir), "kept")
    assert (
        keep_flags.keys() == texts.keys()
        and 0.7 < sum(keep_flags.values()) / len(keep_flags) < 0.82
    )


def test_sharding_returns_metadata_for_each_record(spark, medium_dir, texts):
    rows = queries.hash_tree_sharding(spark, medium_dir).collect()
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32, row.law) for row in rows} == expected
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}


def test_cli_writes_result_to_parquet(spark, small_dir, tmp_path):
    main(["hash_tree_sharding", small_dir, str(tmp_path / "result")])
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == queries.read_table(spark, small_dir).count()
    )
