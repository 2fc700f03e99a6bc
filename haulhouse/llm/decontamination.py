"""Finds passages of benchmark items in a corpus, even with small edits, and removes the documents that hold them.

Texts are compared by their lower-cased letters and digits, with every other run of characters as one space.
An index of the benchmark is broadcast and the corpus streams past it, so the search shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.alignment import QGramIndex, MatchTolerance
from haulhouse.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_texts,
    pack_documents,
    packed_join_key,
    sanitize_text,
)
from haulhouse.llm.storage import settle
from haulhouse.llm.tasks import make_text_udf
from haulhouse.operators.combine import union_all

BLOCK_CHARS = 2_000_000

_LEAKS_SCHEMA = "leaks array<struct<item_id long, start long, end long>>"


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The ``doc_id``, ``text_hash`` and sorted ``leaks`` of each distinct document that holds a benchmark passage.

    ``benchmark`` has the columns ``item_id`` and ``text``. A leak is an ``item_id`` with the ``start`` and ``end``,
    in code points, of a stretch of the document. Null, empty and very short items match nothing; an item without
    an id is reported without one. The benchmark is indexed and broadcast in blocks of about ``block_chars``
    characters, and each block takes one pass over the corpus.
    """
    texts = select_keyed_texts(documents)
    found = union_all(
        _search_index(texts, index)
        for index in _broadcast_indexes(benchmark, tolerance, block_chars)
    )
    return settle(
        found.groupBy(DOCUMENT_KEY_COLUMNS).agg(
            F.sort_array(F.collect_set("leak")).alias("leaks")
        )
    )


def build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """For each row, its ``doc_id``, whether it is ``contaminated``, and its ``leaks``. A null text is clean."""
    leaks = find_leaks(documents, benchmark, tolerance).select(
        packed_join_key(), "leaks"
    )
    joined = pack_documents(documents).join(leaks, "key", "left")
    return joined.select(
        "key.doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """The rows, unchanged, that hold no benchmark passage."""
    leaks = find_leaks(documents, benchmark, tolerance).select(packed_join_key())
    return (
        pack_documents(documents).join(leaks, "key", "left_anti").select("document.*")
    )


def _broadcast_indexes(
    benchmark: DataFrame, tolerance: MatchTolerance, block_chars: int
) -> Iterator[Broadcast]:
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    n_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    for number in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == number
        ).toArrow()
        index = QGramIndex(
            block["item_id"].combine_chunks(), block["text"].combine_chunks(), tolerance
        )
        yield benchmark.sparkSession.sparkContext.broadcast(index)


def _search_index(texts: DataFrame, index: Broadcast) -> DataFrame:
    """Each block's pass is a job of its own, so that a worker holds one index at a time."""
    search = make_text_udf(
        lambda batch: {"leaks": index.value.search(batch)}, _LEAKS_SCHEMA
    )
    found = settle(
        texts.select(
            *DOCUMENT_KEY_COLUMNS, F.explode(search("text")["leaks"]).alias("leak")
        )
    )
    index.destroy()
    return found
