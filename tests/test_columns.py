import datetime as dt

from pyspark.sql import functions as F

from shelfledger.functions.columns import (month_label, next_month, quarter_label,
                                           quarter_start, safe_ratio, sorted_csv)


def test_calendar_helpers():
    assert next_month(dt.date(2025, 12, 1)) == dt.date(2026, 1, 1)
    assert next_month(dt.date(2025, 1, 1), -1) == dt.date(2024, 12, 1)
    assert quarter_start(dt.date(2025, 11, 17)) == dt.date(2025, 10, 1)


def test_labels_and_ratios(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 11, 17), 3.0, 0.0, ["b", None, "a", "b"]),
         (dt.date(2025, 2, 1), 1.0, 4.0, [])],
        "d date, num double, den double, xs array<string>")
    rows = df.select(month_label("d").alias("m"), quarter_label("d").alias("q"),
                     safe_ratio("num", "den").alias("r"), sorted_csv("xs").alias("s")).collect()
    assert (rows[0].m, rows[0].q, rows[0].r, rows[0].s) == ("2025-11-01", "Q4-2025", None, "a,b")
    assert (rows[1].m, rows[1].q, rows[1].r, rows[1].s) == ("2025-02-01", "Q1-2025", 0.25, None)
