"""The stream gives the lines of all distinct orders whatever the arrival order."""

import os
import shutil

from shelfledger.operators.sales import sales_lines
from shelfledger.streaming.sales_stream import start_sales_lines_stream

COLS = ["order_id", "sku", "order_date", "net_sold_eur", "sold_eur"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_reversed_and_repeated_files_with_restart(spark, small_tables, scratch_dir):
    orders = spark.read.parquet(f"{small_tables}/customer_orders.parquet")
    staged, source = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "source")
    orders.repartitionByRange(5, "ingested_at").write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(source)
    arrivals = [*reversed(files), files[0], files[3]]
    output, checkpoint = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "checkpoint")
    for part in (arrivals[:3], arrivals[3:]):
        for name in part:
            target = os.path.join(source, f"{len(os.listdir(source))}-{name}")
            shutil.copyfile(os.path.join(staged, name), target)
            moment = 1_700_000_000 + len(os.listdir(source))
            os.utime(target, (moment, moment))
        start_sales_lines_stream(spark, source, orders.schema, output, checkpoint, files_per_batch=1).awaitTermination()
    assert _rows(spark.read.parquet(output)) == _rows(sales_lines(orders))
