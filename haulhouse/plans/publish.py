"""Publish report results, and run the end-to-end pipeline from extract to reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.model.source import SOURCE_TABLES
from haulhouse.model.table import Tables
from haulhouse.operators.combine import run_in_parallel, row_counts, union_all
from haulhouse.plans.options import LoadOptions
from haulhouse.plans.refresh import refresh
from haulhouse.plans.source_reload import reload_source
from haulhouse.reports import source as source_reports
from haulhouse.reports import star as star_reports
from haulhouse.reports.shared import ReportOptions
from haulhouse.session import bounded_memory
from haulhouse.sources.store import Store
from haulhouse.warehouse.calendar import Calendar


def publish(
    reports: Mapping[str, Callable[[Tables], DataFrame]], tables: Tables, output: Store
) -> DataFrame:
    """Run ``reports`` on ``tables`` and overwrite their stored results in one commit. Returns the row counts.

    Each result is written to one directory. Reading its files in name order preserves the report's sort order.
    """
    with bounded_memory(output.spark), output.transaction():
        run_in_parallel(
            output.spark,
            lambda name: output.replace(name, reports[name](tables)),
            reports,
        )
    return row_counts(output, reports, "report")


def run_full_pipeline(
    spark: SparkSession,
    extract: Tables,
    root: str,
    calendar: Calendar,
    load_options: LoadOptions,
    report_options: ReportOptions,
) -> DataFrame:
    """Load the source tables, refresh the star schema from the loaded rows and publish all twelve reports.

    Outputs are written to the ``source``, ``star`` and ``reports`` stores under ``root``. A failed stage
    publishes nothing and stops the downstream stages. Returns the row count of each output by ``layer``.
    """
    source = Store(spark, f"{root}/source")
    reload_source(extract, source, load_options)
    star = refresh(spark, source, f"{root}/star", calendar, load_options)
    reports = source_reports.all_reports(report_options) | star_reports.all_reports(
        report_options
    )
    counts_by_layer = {
        "source": row_counts(source, [table.name for table in SOURCE_TABLES]),
        "star": row_counts(star, star),
        "report": publish(reports, {**source, **star}, Store(spark, f"{root}/reports")),
    }
    return union_all(
        counts.select(F.lit(layer), "*").toDF("layer", "output_name", "row_count")
        for layer, counts in counts_by_layer.items()
    )
