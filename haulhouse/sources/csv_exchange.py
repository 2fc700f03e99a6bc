"""Monthly CSV export and import of a declared table, for partners that cannot read Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from haulhouse.functions.clock import MINUTE_FORMAT, year_month
from haulhouse.model.table import Table
from haulhouse.operators.conform import conform
from haulhouse.sources.scratch import materialize
from haulhouse.sources.store import Store

QUARANTINE_TABLE = "unparsed_records"

_UNDATED_PARTITION = "none"
_RAW_RECORD_COLUMN = "raw_record"

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
_RECORDS_PER_FILE = 1_000_000

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": MINUTE_FORMAT,
}


def export_monthly(store: Store, df: DataFrame, table: Table, time_column: str) -> str:
    """Replace the store's CSV export of ``table`` and return its path.

    The output is partitioned by the month of ``time_column``, with a separate partition for nulls. Timestamps
    are written with minute precision, and empty strings are written as null.
    """
    monthly_df = conform(df, table).withColumn(
        "month", F.coalesce(year_month(time_column), F.lit(_UNDATED_PARTITION))
    )
    writer = monthly_df.hint("rebalance", "month").write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    )
    with store.transaction():
        writer.partitionBy("month").csv(store.new_folder(f"{table.name}_csv"))
    return get_latest_export_path(store, table)


def get_latest_export_path(store: Store, table: Table) -> str:
    """Return the path of the store's latest complete export of ``table``."""
    return store.folders(f"{table.name}_csv")[0]


def import_csv(store: Store, folder: str, table: Table) -> DataFrame:
    """Replace the stored ``table`` with the CSV files under ``folder``, and return it.

    Records that fail to parse with the declared schema are quarantined along with their source file path.
    """
    reader = store.spark.read.schema(
        table.schema.add(_RAW_RECORD_COLUMN, StringType())
    ).options(
        **_CSV_OPTIONS,
        multiLine=True,
        recursiveFileLookup=True,
        columnNameOfCorruptRecord=_RAW_RECORD_COLUMN,
    )
    records = materialize(
        reader.csv(folder).withColumn("file", F.col("_metadata.file_path"))
    )
    with store.transaction():
        store.replace(
            QUARANTINE_TABLE,
            records.filter(F.isnotnull(_RAW_RECORD_COLUMN)).select(
                "file", _RAW_RECORD_COLUMN
            ),
        )
        return store.replace(
            table.name, conform(records.filter(F.isnull(_RAW_RECORD_COLUMN)), table)
        )
