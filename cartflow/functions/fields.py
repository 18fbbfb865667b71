"""Parsers for click event string fields. Malformed values become null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_to_timestamp, when

ColumnOrName = Column | str

# Spark's maximum decimal precision, with a scale of 2 for cents.
MONEY = "decimal(38,2)"


def column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_non_empty(first_col: str, *other_cols: str) -> Column:
    """Check that none of the named columns is null or an empty string."""
    condition = F.col(first_col) != ""
    for name in other_cols:
        condition &= F.col(name) != ""
    return condition


def empty_as_null(col: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return when(column(col) != "", column(col))


def is_type(*event_types: str) -> Column:
    """Check whether ``event_type`` exactly matches one of the given types."""
    return F.col("event_type").isin(*event_types)


def parse_timestamp(col: ColumnOrName) -> Column:
    """Parse a timestamp string, respecting its time zone."""
    return try_to_timestamp(col)


def float_price(col: ColumnOrName = "price") -> Column:
    """Parse the price as a 32-bit float, matching the streaming scorer."""
    return column(col).try_cast("float")


def exact_price(col: ColumnOrName = "price") -> Column:
    """Parse the price as a decimal, rounded half up to cents. Values >= 1e36 overflow to null."""
    return column(col).try_cast(MONEY)


def finite_or_null(col: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(col) < float("inf"), column(col))


def fill_unknown(col: ColumnOrName) -> Column:
    """Replace nulls and empty strings with ``'unknown'``."""
    return coalesce(empty_as_null(col), lit("unknown"))
