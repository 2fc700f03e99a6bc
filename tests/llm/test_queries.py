"""Tests for the built-in corpus queries on the sample tables."""

import zlib
from contextlib import closing

import duckdb
import numpy as np
import pytest

from haulhouse.llm import queries, sql
from tests.llm.support import read_parquet_rows
from tests.support.compare import (
    Result,
    assert_same_result,
    assert_same_rows,
    rows,
    spark_result,
)
from tests.support.failures import losing_executors


def stated(folder: str, statement: str) -> Result:
    with closing(duckdb.connect()) as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{folder}/{table}.parquet')"
            )
        relation = connection.sql(statement)
        spark_types = [
            str(dtype).lower().replace("varchar", "string") for dtype in relation.types
        ]
        return Result(list(zip(relation.columns, spark_types)), relation.fetchall())


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.document_licenses, sql.LICENSE_NAME_MENTIONS, id="licenses"
        ),
        pytest.param(queries.repeated_passages, sql.REPEATED_PASSAGES, id="passages"),
        pytest.param(
            queries.near_duplicate_components,
            sql.NEAR_DUPLICATE_COMPONENTS,
            id="near duplicates",
        ),
        pytest.param(queries.archived_pages, sql.ARCHIVED_PAGES, id="pages"),
    ],
)
def test_query_matches_reference_sql_despite_executor_loss(
    session, sample_dir, query, statement
):
    expected = stated(sample_dir, statement)
    with losing_executors(session):
        result_df = query(session, sample_dir)
        assert_same_result(
            spark_result(result_df.select(result_df.columns[: len(expected.columns)])),
            expected,
        )


def test_token_files_match_reference_tokenizer(session, sample_dir, plain_ids):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    ):
        token_ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    with losing_executors(session):
        assert_same_rows(queries.range_coded_tokens(session, sample_dir), expected)
    assert (
        queries.token_length_histogram(session, sample_dir).first()["total_tokens"]
        == offset
    )


def test_predicts_language_of_held_out_documents(session, sample_dir):
    true_langs = dict(read_parquet_rows(sample_dir, "documents", "doc_id", "lang"))
    predicted_langs = dict(
        rows(
            queries.document_languages(session, sample_dir).filter("held_out"),
            "doc_id",
            "lang_pred",
        )
    )
    assert set(predicted_langs) == {
        doc_id for doc_id in true_langs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean(
            [lang == true_langs[doc_id] for doc_id, lang in predicted_langs.items()]
        )
        > 0.97
    )


def test_flags_documents_containing_benchmark_text(session, sample_dir):
    benchmark_items = [
        " ".join(text.split())
        for text, in read_parquet_rows(sample_dir, "benchmark", "text")
    ]
    texts = {
        doc_id: " ".join(text.split())
        for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, any(item in text for item in benchmark_items))
        for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_leaks(session, sample_dir).select("doc_id", "contaminated"),
        expected,
    )


def test_detects_held_out_toxic_documents_in_every_language(session, large_sample_dir):
    documents_df, labels_df = (
        queries.read_table(session, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    classifier = queries.train_quality_classifier(
        documents_df, labels_df.filter("doc_id % 4 > 0")
    )
    held_out_df = documents_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    predictions = held_out_df.select(
        "lang", "toxic", classifier.posteriors().alias("chances")
    ).toPandas()
    predicted_toxic = predictions.chances.map(np.argmax) == classifier.domains.index(
        "toxic"
    )
    recall = predicted_toxic[predictions.toxic == 1].groupby(predictions.lang).mean()
    assert len(recall) == 4 and recall.min() >= 0.5
    assert predicted_toxic[predictions.toxic == 0].mean() < 0.01


def test_default_mixture_matches_target_weights(session, sample_dir):
    rates = queries.mixture_rates(session, sample_dir).toPandas()
    for domain, weight in queries.RECIPE.weights.items():
        expected_tokens = (rates.rate * rates.n_tokens * rates[f"p_{domain}"]).sum()
        assert expected_tokens / rates.n_tokens.sum() == pytest.approx(weight, rel=2e-3)
    assert np.average(
        rates.p_toxic, weights=rates.rate * rates.n_tokens
    ) == pytest.approx(0.01, rel=2e-3)
