"""Five-stage pipeline that converts the ``documents`` table into range-coded training tokens.

Each stage takes a Spark session, the previous stage's output and the input table directory. All but the last
return rows of their input with every column unchanged. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulhouse.llm.decontamination import drop_contaminated
from haulhouse.llm.language import fit_language_filters, filter_known_languages
from haulhouse.llm.mixing import fit_rates, resample
from haulhouse.llm.near_duplicates import drop_near_duplicates
from haulhouse.llm.queries import (
    RECIPE,
    train_quality_classifier,
    read_table,
    load_default_encoder,
    write_and_verify_tokens,
)
from haulhouse.llm.storage import materialize_result
from haulhouse.session import build_session


def identify_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the languages learned from ``lang``."""
    return filter_known_languages(docs, fit_language_filters(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of any repeated rows."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample and upsample documents so the domains learned from the ``labels`` table match their target weights."""
    classifier = train_quality_classifier(docs, read_table(spark, data_dir, "labels"))
    return resample(
        docs, fit_rates(docs, classifier, load_default_encoder(spark), RECIPE)
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token files, including every copy of a repeated document, and return the read-back results."""
    return write_and_verify_tokens(docs, folder)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_domains),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages, materializing each intermediate result. Tokens are written to ``folder`` or scratch space."""
    docs = read_table(spark, data_dir)
    *preprocessing_stages, (_, write_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = materialize_result(partial(stage, spark, docs, data_dir))
    return write_stage(spark, docs, data_dir, folder)


def main() -> None:
    parser = ArgumentParser(
        description="Turn a folder of corpus tables into range-coded token files."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder of the tables documents, benchmark and labels",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token files"
    )
    args = parser.parse_args()
    written_docs = run(build_session(), args.input, args.output)
    written_docs.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
