from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from haulhouse.llm.token_files import read_token_files
from haulhouse.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, make_dataframe, prose
from tests.support.compare import rows

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture
def corpus(tmp_path):
    """Build 60 base documents, every third a table. Document 1 overlaps the benchmark; 60 and 61 (nearly) duplicate 2."""
    rng = Random(1)
    texts = [
        (" " if doc_id % 3 else " | ").join(prose(rng, 80)) for doc_id in range(60)
    ]
    texts += [texts[2], f"{texts[2]} kaki"]
    labels = {
        "doc_id": range(60),
        "quality": [min(doc_id % 3, 1) for doc_id in range(60)],
        "toxic": [0] * 60,
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [texts[1][100:300]]}),
        tmp_path / "benchmark.parquet",
    )
    edge_cases = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (None, " ".join(prose(rng, 80)), None),
        (4, texts[4], "aa"),
    ]
    return [(doc_id, text, "aa") for doc_id, text in enumerate(texts)] + edge_cases


def test_each_stage_returns_expected_documents_and_preserves_schema(
    session, corpus, plain_ids, tmp_path
):
    documents_df, ids_by_stage = make_dataframe(session, corpus, SCHEMA), {}
    expected_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(session, documents_df, str(tmp_path)))
        assert documents_df.dtypes == expected_dtypes
        ids_by_stage[name] = [
            doc_id for doc_id, in rows(documents_df.orderBy("doc_id"), "doc_id")
        ]

    assert ids_by_stage["language_id"] == [None, *range(5), *range(4, 62)]
    assert ids_by_stage["near_duplicates"] == [None, *range(60)]
    assert ids_by_stage["decontamination"] == [None, 0, *range(2, 60)]
    assert {doc_id for doc_id in range(2, 60) if doc_id % 3} <= set(
        ids_by_stage["mixing"]
    )
    assert sum(doc_id in ids_by_stage["mixing"] for doc_id in range(0, 60, 3)) < 10

    corpus_pipeline.write_tokens(
        session, documents_df, str(tmp_path), f"{tmp_path}/tokens"
    )
    written_rows = rows(
        read_token_files(session, f"{tmp_path}/tokens").orderBy("start"),
        "doc_id",
        "ids",
    )
    assert written_rows == [
        (doc_id, plain_ids(text))
        for doc_id, text in rows(documents_df.orderBy("doc_id"), "doc_id", "text")
    ]


def test_empty_input_writes_no_rows(session, corpus, tmp_path):
    make_dataframe(session, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(session, str(tmp_path))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        [],
    )
