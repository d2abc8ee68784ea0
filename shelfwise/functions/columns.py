"""Column expressions shared by the operators.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)
# Exact decimal used to carry rates and weights stored as doubles
# (0.3105, 2.21, 0.05) into money arithmetic without binary rounding.
EXACT_RATE = T.DecimalType(18, 6)


def norm_text(col: str | Column) -> Column:
    """Trimmed, lower-cased text: how categories and labels are compared."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def as_double(col: str | Column) -> Column:
    """The column as a double."""
    return (F.col(col) if isinstance(col, str) else col).cast("double")


def share_pct(part: str | Column, whole: str | Column) -> Column:
    """100 x part / whole as a double; null when whole is 0 or null."""
    return F.try_divide(as_double(part) * F.lit(100.0), as_double(whole))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(as_double(num), as_double(den))


def money_sum(col: str | Column) -> Column:
    """Exact decimal sum, widened to DECIMAL(38,2)."""
    return F.sum(col).cast(MONEY_SUM)


def exact(col: str | Column) -> Column:
    """A double rate or weight as an exact decimal (by its shortest text)."""
    return (F.col(col) if isinstance(col, str) else col).cast(EXACT_RATE)


def cents(col: Column) -> Column:
    """Round half-even to cents as DECIMAL(18,2)."""
    return F.bround(col, 2).cast(MONEY)


def count_where(cond: Column) -> Column:
    """Number of rows where cond is true (nulls do not count)."""
    return F.count_if(cond)


def no_negative_zero(col: Column) -> Column:
    """Show -0.0 as 0.0 (adding +0.0 maps -0.0 to +0.0 and keeps others)."""
    return col + F.lit(0.0)


# Rows that a partition of a large table gets; a task that sorts or hashes it holds them in memory.
PARTITION_ROWS = 500_000


def spread(df: DataFrame, *by: str, rows: int = 0) -> DataFrame:
    """The rows dealt by the columns ``by`` over all shuffle partitions of the session.

    Where ``rows`` of them, or of what they grow into, are too many for that,
    there are more partitions, so a task's memory does not grow with the table.

    Adaptive execution joins partitions that are small in bytes.  That number
    says little where each row grows into many later, or where rows compress to
    almost nothing; partitions of a given number are left as they are.
    """
    return df.repartition(max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // PARTITION_ROWS)), *by)


def unique_rows(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Identical repeated rows count once.

    With ``keys``, rows equal on those columns are known copies, so hashing
    only the key columns gives the same result with a narrower shuffle.
    """
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()
