"""Orders and sales per order day, kept up to date while export lines arrive.

The stream remembers which lines it has counted, by line id, and the running
sums of every day, both in its checkpoint. Lines can be years late, so neither
is ever forgotten: the memory grows with the lines. Set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB store on a cluster, so that it
lies on disk. Sums are decimal numbers, so they don't depend on the order of
arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.functions.cleaning import parse_order_date
from mandi.functions.text import read_amount
from mandi.session import run_folder
from mandi.sources.tables import LANDING, table_path
from mandi.streaming.incremental import landing_stream

DAILY = "daily_sales"
SCHEMA = "order_date date, orders bigint, sales double"


def daily_sales(lines: DataFrame) -> DataFrame:
    """Orders and sales per order day; lines with equal ``src_row`` count once,
    those without a readable day don't count, unreadable amounts add nothing."""
    return (lines.dropDuplicates(["src_row"])
            .select(parse_order_date("order_date").alias("order_date"), read_amount("final_amount_inr").alias("amount"))
            .where(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("sales")))


def live_daily_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None, landing_dir: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Count every landing file available now, then stop; returns the stored days.

    Running again with the same ``out_dir`` goes on from there: it counts only
    files that arrived since, and of them only new lines. Every batch writes all days to
    a new folder of ``<out_dir>/daily_sales``, named for the batch; the latest one holds.
    A batch that is run again after a failure replaces its own folder.
    """
    out_dir = (out_dir or run_folder(spark, "live_daily_sales")).rstrip("/")
    schema = spark.read.parquet(table_path(data_dir, LANDING)).schema
    lines = landing_stream(spark, schema, landing_dir or data_dir, files_per_batch=files_per_batch)

    def store(days: DataFrame, batch: int) -> None:
        days.write.mode("overwrite").parquet(f"{out_dir}/{DAILY}/batch={batch}")

    query = (daily_sales(lines).writeStream.outputMode("complete").foreachBatch(store)
             .option("checkpointLocation", f"{out_dir}/_stream_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{DAILY}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stored = [x.getPath().getName() for x in files.listStatus(path)] if files.exists(path) else []
    batches = [int(name.partition("=")[2]) for name in stored if name.startswith("batch=")]
    if not batches:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(f"{out_dir}/{DAILY}/batch={max(batches)}")
