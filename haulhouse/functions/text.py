"""String functions. The source database stores empty strings as null, so the two are treated as equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulhouse.functions import ColumnOrName, as_column


def label(column: str, alias: str | None = None) -> Column:
    """Convert empty strings to null without trimming. Keep the column name unless ``alias`` is given."""
    return F.expr(f"if(`{column}` = '', NULL, `{column}`) AS `{alias or column}`")


def is_empty(column: str) -> Column:
    """Check for null or an empty string. Whitespace-only strings are not considered empty."""
    return F.expr(f"`{column}` IS NULL OR `{column}` = ''")


def full_name(
    first: ColumnOrName = "first_name", last: ColumnOrName = "last_name"
) -> Column:
    """Concatenate first and last name with a space. Nulls are treated as empty strings, so the space is always kept."""
    return F.concat_ws("", first, F.lit(" "), last)


def format_plain_number(number: ColumnOrName) -> Column:
    """Format an exact number without redundant zeros: 1500.00 as ``1500``, 0.50 as ``.5`` and 0 as ``0``."""
    without_trailing_zeros = F.regexp_replace(
        as_column(number).cast("string"), r"\.0*$|(\.\d*?)0+$", "$1"
    )
    return F.regexp_replace(without_trailing_zeros, r"^(-?)0\.", "$1.")
