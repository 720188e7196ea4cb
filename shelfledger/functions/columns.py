"""Column expressions shared by the operators. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c) -> Column:
    """Trimmed, lower-cased text (outer white space and case never matter)."""
    return F.lower(F.trim(col_or(c)))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(col_or(c)), "month")


def next_month(d: dt.date, months: int = 1) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    return dt.date(d.year + y, m + 1, 1)


def first_of_month(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, 1)


def quarter_start(d: dt.date) -> dt.date:
    return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def in_month(c, month: dt.date) -> Column:
    """Half-open test ``month <= c < next month`` on a date or local timestamp.

    Written as a plain range so the predicate reaches the Parquet scan.
    """
    c = col_or(c)
    return (c >= F.lit(month)) & (c < F.lit(next_month(month)))


def ts_at_midnight(c) -> Column:
    """A date as a local wall-clock timestamp at 00:00."""
    return col_or(c).cast(T.TimestampNTZType())


def local_wall_clock(ts, zone, spark: SparkSession) -> Column:
    """An instant (timestamp) as wall-clock time in ``zone`` (timestamp_ntz)."""
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(session_zone), col_or(zone),
                              col_or(ts).cast(T.TimestampNTZType()))


def money(c) -> Column:
    """A decimal money amount as a double for rebate arithmetic."""
    return col_or(c).cast(T.DoubleType())


def zero_if_null(c) -> Column:
    return F.coalesce(col_or(c), F.lit(0))


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when the denominator is zero or NULL."""
    num, den = col_or(num).cast("double"), col_or(den).cast("double")
    return F.when(den != 0, num / den)


def sorted_csv(array_col) -> Column:
    """Distinct non-null strings sorted ascending and joined by commas; NULL when empty."""
    arr = F.array_sort(F.array_distinct(F.filter(col_or(array_col), lambda x: x.isNotNull())))
    return F.when(F.size(arr) > 0, F.array_join(arr, ","))


def month_label(c) -> Column:
    """Month label ``yyyy-MM-dd`` of the month's first day."""
    return F.date_format(month_start(c), "yyyy-MM-dd")


def quarter_label(c) -> Column:
    """Quarter label ``Qn-yyyy``."""
    d = F.to_date(col_or(c))
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit("-"),
                    F.year(d).cast("string"))


def literal_table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small DataFrame built from configuration values (size bounded by the config)."""
    return spark.createDataFrame(list(rows), schema)
