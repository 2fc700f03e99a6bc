"""Change detection between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.text import label


def snapshot_diff(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per differing key, with a ``change_type`` of ``added``, ``removed`` or ``changed``.

    For a changed row, ``changed_columns`` lists the differing columns in schema order. Comparison is
    null-safe and treats empty strings as null.
    """
    if set(old_df.columns) != set(new_df.columns):
        raise ValueError(
            f"The snapshots differ in the columns {sorted(set(old_df.columns) ^ set(new_df.columns))}"
        )
    value_dtypes = {
        name: dtype for name, dtype in old_df.dtypes if name not in key_cols
    }
    values = F.struct(
        *(
            label(name) if dtype == "string" else name
            for name, dtype in value_dtypes.items()
        )
    )
    joined = old_df.select(*key_cols, values.alias("old")).join(
        new_df.select(*key_cols, values.alias("new")), list(key_cols), "full"
    )

    old_row, new_row = F.col("old"), F.col("new")
    changed_cols = F.concat_ws(
        ",",
        *(
            F.when(~old_row[name].eqNullSafe(new_row[name]), name)
            for name in value_dtypes
        ),
    )
    change_type = (
        F.when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .otherwise("changed")
    )
    return joined.select(
        *key_cols,
        change_type.alias("change_type"),
        F.when(old_row.isNotNull() & new_row.isNotNull(), changed_cols).alias(
            "changed_columns"
        ),
    ).filter(~F.col("changed_columns").eqNullSafe(""))
