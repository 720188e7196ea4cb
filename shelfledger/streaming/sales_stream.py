"""Sales lines kept up to date from a stream of customer order exports.

Files may arrive in any order, weeks late and more than once. Each batch drops its own repeats
and, by a hash of the whole order row, those that the table has already; only the order months
that the batch touches are read for that. An order's lines are written by one task into one
month, so a batch that stopped halfway is completed, not repeated, when it runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.columns import month_start
from ..operators.sales import sales_lines

ROW_HASH = ("row_hash_1", "row_hash_2")


def hashed_orders(orders: DataFrame) -> DataFrame:
    """Distinct order rows with a 128-bit hash of all their columns."""
    columns = [F.array(*[F.col(c).isNull() for c in orders.columns]), *orders.columns]
    return orders.distinct().withColumns(
        {name: F.xxhash64(F.lit(seed), *columns) for seed, name in enumerate(ROW_HASH)})


def monthly_lines(orders: DataFrame) -> DataFrame:
    """Sales lines of distinct orders with their order month and row hash."""
    return (sales_lines(hashed_orders(orders), distinct_rows=True, carry=ROW_HASH)
            .withColumn("order_month", month_start("order_date")))


def append_new_lines(batch: DataFrame, output: str) -> None:
    """Adds the sales lines of order rows that the table at ``output`` doesn't have."""
    spark = batch.sparkSession
    lines = monthly_lines(batch)
    spark.createDataFrame([], lines.schema).write.mode("append").partitionBy("order_month").parquet(output)
    months = [r.order_month for r in lines.select("order_month").distinct().collect()]
    known = (spark.read.schema(lines.schema).parquet(output).where(F.col("order_month").isin(months))
             .select(*ROW_HASH).distinct())
    (lines.join(known, list(ROW_HASH), "left_anti").select(*lines.columns)
     .write.mode("append").partitionBy("order_month").parquet(output))


def start_sales_lines_stream(spark: SparkSession, source: str, schema: StructType,
                             output: str, checkpoint: str, files_per_batch: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Reads customer order Parquet files arriving under ``source`` and appends sales lines
    to the Parquet table at ``output``. ``checkpoint`` must be a folder every executor sees;
    restarting with the same checkpoint continues where the last run stopped."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: append_new_lines(batch, output)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
