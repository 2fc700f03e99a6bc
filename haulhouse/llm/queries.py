"""Predefined queries over a directory containing the ``documents``, ``benchmark``, ``labels`` and ``pages`` tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions import alias_columns
from haulhouse.llm.decontamination import build_contamination_report
from haulhouse.llm.domains import DomainClassifier, fit_domain_classifier
from haulhouse.llm.language import fit_language_filters, predict_language
from haulhouse.llm.license_rules import COMMON_NAME_RULES, RULES
from haulhouse.llm.licenses import scan_licenses
from haulhouse.llm.mixing import MixtureConfig, copies, fit_rates
from haulhouse.llm.near_duplicates import find_near_duplicate_groups
from haulhouse.llm.page_archive import archive_pages, list_pages
from haulhouse.llm.substrings import remove_repeated_passages
from haulhouse.llm.token_counts import length_histogram, with_summary
from haulhouse.llm.token_files import read_token_files, write_token_files
from haulhouse.llm.tokenizer import Encoder
from haulhouse.sources.scratch import create_scratch_folder

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2
RECIPE = MixtureConfig({"clean": 0.94, "low_quality": 0.05, "toxic": 0.01})


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Encoder:
    """Load the encoder used to write and count corpus tokens from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return Encoder(spark, path, END_ID, by_word=True)


def write_and_verify_tokens(
    documents: DataFrame, folder: str | None = None
) -> DataFrame:
    """Write token files (to scratch space by default) and read back each document's location and checksum."""
    spark = documents.sparkSession
    folder = folder or create_scratch_folder(spark, "tokens")
    write_token_files(documents, load_default_encoder(spark), folder)
    return read_token_files(spark, folder, with_ids=False)


def train_quality_classifier(
    documents: DataFrame, labels: DataFrame
) -> DomainClassifier:
    """Train a classifier for the ``RECIPE`` domains on the ``quality`` and ``toxic`` flags. Toxic takes precedence."""
    domain = (
        F.when(F.col("toxic") == 1, "toxic")
        .when(F.col("quality") == 0, "low_quality")
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), "clean")
    )
    return fit_domain_classifier(
        documents, labels.select("doc_id", domain.alias("domain"))
    )


def range_coded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write range-coded token files and read back each document's location, length and checksum."""
    return write_and_verify_tokens(read_table(spark, data_dir))


def token_length_histogram(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (25, 50, 75, 90, 95, 99),
    limits: Sequence[int] = (512, 1024, 2048, 4096, 8192, 32768),
) -> DataFrame:
    """Return a histogram of document token counts, with quantiles and truncation statistics per context limit."""
    return with_summary(
        length_histogram(read_table(spark, data_dir), load_default_encoder(spark)),
        percents,
        limits,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the rows, plus any with null ids, are held out from training."""
    documents = read_table(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    filters = fit_language_filters(documents.filter(~held_out))
    predicted = documents.select(
        "doc_id",
        *alias_columns(held_out=held_out, prediction=predict_language(spark, filters)),
    )
    return predicted.select("doc_id", "held_out", "prediction.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's license labels, and the places where it names the MIT, Apache or General Public License."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    common_rule_ids = [RULES.index(rule) for rule in COMMON_NAME_RULES]
    scanned = scan_licenses(read_table(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["rule"].isin(common_rule_ids))
    ).select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base=F.size("base").cast("long"),
            first_word=F.array_min("base.first_word").cast("long"),
            last_word=F.array_max("base.first_word").cast("long"),
            base_labels=format_labels(F.col("base.label")),
            labels=format_labels(F.concat("base.label", "detections.label")),
            score="score",
            resolved_labels=format_labels(F.col("detections.label")),
        ),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's total and removed word counts and a hash of its remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of shingles, and the smallest id that near duplicates connect it to."""
    return find_near_duplicate_groups(read_table(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and matching spans."""
    report = build_contamination_report(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    spans = F.transform(
        "leaks",
        lambda leak: F.format_string(
            "%s@%d-%d", leak["item_id"], leak["start"], leak["end"]
        ),
    )
    n_items = F.size(F.array_distinct("leaks.item_id")).cast("long")
    return report.select(
        "doc_id",
        "contaminated",
        *alias_columns(n_items=n_items, leaks=F.array_join(spans, ",")),
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely domain, fitted sampling rate under ``RECIPE`` and number of sampled copies."""
    documents = read_table(spark, data_dir)
    classifier = train_quality_classifier(
        documents, read_table(spark, data_dir, "labels")
    )
    rates = fit_rates(documents, classifier, load_default_encoder(spark), RECIPE)
    domains = F.lit(classifier.domains).cast("array<string>")
    top_domain = F.get(
        domains,
        (F.array_position("posteriors", F.array_max("posteriors")) - 1).cast("int"),
    )
    posterior_by_domain = F.map_from_arrays(domains, "posteriors")
    probs = {
        f"p_{domain}": F.coalesce(posterior_by_domain[domain], F.lit(0.0))
        for domain in RECIPE.weights
    }
    return rates.select(
        "doc_id",
        "n_tokens",
        *alias_columns(domain=top_domain, **probs, rate="rate", copies=copies()),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated WARC archive and read back each page's payload size, digest and record type."""
    folder = create_scratch_folder(spark, "archive")
    archive_pages(read_table(spark, data_dir, "pages"), folder)
    return list_pages(spark, folder)
