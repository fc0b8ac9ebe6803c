"""Structured Streaming jobs over the point-of-sale feed.

The feed is a landing folder of Parquet files with the ``pos_transactions``
schema, processed oldest file first with a bounded number of files per
micro-batch. Positions and batch ids live in each query's checkpoint folder,
so a stopped or failed query resumes exactly where it left off.

None of these jobs sets a watermark: late lines (sold months before they
arrive) and redelivered copies must still count, and a watermark would drop
them. Where state is kept (running totals, seen arrival numbers) it lives in
the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.cleaning import (clean_product_master, parse_transactions, price_rejects, priced_products,
                                         rejected_lines, valid_lines)
from tillstar.operators.joins import JOINED_COLUMNS, join_customers
from tillstar.plans.master import join_master_at, valid_versions, versions_with_waiting
from tillstar.plans.warehouse import Warehouse, sale_amount
from tillstar.session import staged
from tillstar.sources.extracts import POS_TRANSACTIONS

PRODUCT_COLUMNS = ["product_id", "product_name", "product_price", "supplier_id", "supplier_name", "store_id",
                   "store_name"]


def read_feed(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The transaction feed as a stream, at most ``files_per_batch`` files per micro-batch.

    A file counts however old it is; by default Spark skips files a week older than the newest.
    """
    return (spark.readStream.schema(POS_TRANSACTIONS)
            .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d")
            .parquet(landing_dir))


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace batch ``batch_id``'s partition of a table, so a replayed batch leaves no duplicate."""
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def stream_transactions(spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_dir: str,
                        files_per_batch: int = 1) -> StreamingQuery:
    """Type every line of the feed; valid lines go to ``lines``, unparsable ones to ``quarantine``.

    Runs until the landing folder is consumed (``availableNow``) and returns
    the finished query; started again on the same checkpoint it reads only
    files it has not committed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_transactions(batch).persist()
        _overwrite_batch(valid_lines(parsed), f"{out_dir}/lines", batch_id)
        _overwrite_batch(rejected_lines(parsed), f"{out_dir}/quarantine", batch_id)
        parsed.unpersist()

    return _run(read_feed(spark, landing_dir, files_per_batch).writeStream
                .foreachBatch(write).option("checkpointLocation", checkpoint_dir)
                .trigger(availableNow=True).start())


def read_typed_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The main and quarantine outputs of ``stream_transactions``, together."""
    cols = ["order_id", "order_time", "product_id", "qty", "customer_id", "time_id", "seq", "received_at",
            "reject_reason"]
    # Declared, because a feed without rejected lines writes no quarantine files to infer it from.
    schema = parse_transactions(spark.createDataFrame([], POS_TRANSACTIONS)).select(*cols).schema
    return (spark.read.schema(schema).parquet(f"{out_dir}/lines").select(*cols)
            .unionByName(spark.read.schema(schema).parquet(f"{out_dir}/quarantine").select(*cols)))


def stream_join_master(spark: SparkSession, landing_dir: str, customers: DataFrame, products: DataFrame,
                       checkpoint_dir: str, out_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Join each micro-batch of valid lines to customers and to a product master fixed at start.

    A stream-static inner join: no state is kept between batches, and each line
    meets the whole master. The file sink commits each batch exactly once.
    """
    master = priced_products(clean_product_master(products)).select(*PRODUCT_COLUMNS)
    lines = valid_lines(parse_transactions(read_feed(spark, landing_dir, files_per_batch)))
    joined = join_customers(lines, customers).join(master, "product_id", "inner").select(*JOINED_COLUMNS)
    return _run(joined.writeStream.format("parquet").option("path", out_dir)
                .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def stream_load_warehouse(spark: SparkSession, landing_dir: str, customers: DataFrame, products: DataFrame,
                          checkpoint_dir: str, target_dir: str, files_per_batch: int = 1,
                          after_dimensions: Callable[[int], None] | None = None) -> StreamingQuery:
    """Load the star schema per micro-batch: quarantine, dimensions, facts, then the commit.

    A replayed batch (after a failure, or a rerun on the same checkpoint) takes the
    place of its earlier output in all tables. ``after_dimensions`` is called with the
    batch id between the dimension and fact writes.
    """
    wh = Warehouse(spark, target_dir)
    master = priced_products(clean_product_master(products))

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_transactions(batch)
        joined = join_customers(valid_lines(parsed), customers).join(
            master.select(*PRODUCT_COLUMNS), "product_id", "inner").select(*JOINED_COLUMNS)
        wh.write_batch(joined, batch_id, rejected=rejected_lines(parsed),
                       bad_products=None if batch_id else price_rejects(products), after_dimensions=after_dimensions)

    return _run(read_feed(spark, landing_dir, files_per_batch).writeStream
                .foreachBatch(write).option("checkpointLocation", checkpoint_dir)
                .trigger(availableNow=True).start())


def stream_refresh_master(spark: SparkSession, landing_dir: str, customers: DataFrame,
                          products: Callable[[], DataFrame], updates: Callable[[], DataFrame], checkpoint_dir: str, target_dir: str,
                          files_per_batch: int = 1) -> StreamingQuery:
    """Load facts and dimensions, pricing each line with the master as it stood when the line arrived.

    The master's versions come from the first extract and every later
    extract; a price change therefore affects only lines that arrive after
    it, whatever the batch boundaries or processing times. ``products`` and
    ``updates`` read the extracts; they are called for every batch, so an extract
    that lands while the stream runs prices the lines that arrive after it.
    """
    wh = Warehouse(spark, target_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        versions = valid_versions(products(), updates())
        parsed = parse_transactions(batch)
        lines = join_customers(valid_lines(parsed), customers)
        joined = join_master_at(lines, versions, "received_at").select(*JOINED_COLUMNS)
        wh.write_batch(joined, batch_id, rejected=rejected_lines(parsed))

    return _run(read_feed(spark, landing_dir, files_per_batch).writeStream
                .foreachBatch(write).option("checkpointLocation", checkpoint_dir)
                .trigger(availableNow=True).start())


MATCHED_AT = T.StructField("matched_at", T.TimestampNTZType())


def stream_retry_unmatched(spark: SparkSession, landing_dir: str, customers: DataFrame,
                           products: Callable[[], DataFrame], updates: Callable[[], DataFrame], checkpoint_dir: str,
                           target_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """As stream_refresh_master(), but sales whose product has no valid price yet wait for one.

    Each batch tries the waiting lines again with the master extracts it reads, and hands on
    those that still meet nothing. What waits is committed together with the batch's facts, so
    no line is lost or loaded twice when the stream stops. Facts keep ``matched_at``: the arrival
    of the line, or of the extract that supplied the price.
    """
    wh = Warehouse(spark, target_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        versions = staged(versions_with_waiting(products(), updates()), "versions")
        parsed = parse_transactions(batch)
        fresh = valid_lines(parsed).where("product_id is not null").join(customers.select("customer_id").distinct(), "customer_id",
                                                                        "left_semi").drop("reject_reason")
        lines = staged(fresh.unionByName(wh.waiting_lines(batch_id, fresh.schema)), "lines")
        joined = join_master_at(join_customers(lines, customers), versions, "received_at").withColumn(
            "matched_at", F.greatest("received_at", "supplied_at"))
        last = versions.groupBy("product_id").agg(F.max(F.coalesce("valid_to", F.lit("9999-12-31").cast("timestamp_ntz"))).alias("until"))
        waiting = lines.join(last, "product_id", "left").where("until is null or received_at >= until").select(*lines.columns)
        wh.write_batch(joined.select(*JOINED_COLUMNS, "matched_at"), batch_id, rejected=rejected_lines(parsed), waiting=waiting,
                       extra=("matched_at",))

    return _run(read_feed(spark, landing_dir, files_per_batch).writeStream
                .foreachBatch(write).option("checkpointLocation", checkpoint_dir)
                .trigger(availableNow=True).start())


def _upsert_updates(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for update-mode aggregates: each batch's changed rows in their own partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(batch, path, batch_id)
    return write


def read_latest_totals(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of every key of an update-mode aggregate: its row from the latest batch."""
    stored = spark.read.parquet(path)
    w = F.max(F.struct("batch_id", *values)).alias("w")
    return stored.groupBy(*keys).agg(w).select(*keys, *[F.col(f"w.{c}").alias(c) for c in values])


DAILY_STORE_KEYS = ["store_id", "order_date"]
DAILY_STORE_VALUES = ["revenue", "lines", "units"]


def stream_daily_store_revenue(spark: SparkSession, landing_dir: str, customers: DataFrame, products: DataFrame,
                               checkpoint_dir: str, out_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Per-store daily revenue, lines and units, updated as lines stream in.

    The running totals are streaming aggregation state in the checkpoint.
    Update mode emits only the groups a batch changed; a line that arrives
    months after its sale updates its own sale date.
    """
    master = priced_products(clean_product_master(products)).select(*PRODUCT_COLUMNS)
    lines = valid_lines(parse_transactions(read_feed(spark, landing_dir, files_per_batch)))
    joined = join_customers(lines, customers).join(master, "product_id", "inner")
    totals = (joined.groupBy("store_id", F.to_date("order_time").alias("order_date"))
              .agg(F.sum(sale_amount()).alias("revenue"), F.count(F.lit(1)).alias("lines"),
                   F.sum("qty").cast("bigint").alias("units")))
    return _run(totals.writeStream.outputMode("update").foreachBatch(_upsert_updates(out_dir))
                .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def stream_dedupe_redelivered(spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_dir: str,
                              files_per_batch: int = 1) -> StreamingQuery:
    """Drop redelivered copies (same ``seq``) and keep every distinct line.

    The seen arrival numbers are kept in the checkpoint, as a table with a part for each
    batch, so a copy is caught however late it comes. No watermark bounds them, because a bound
    would let late copies through. A batch reads only the parts of the table that its own
    numbers may lie in. The output is partitioned by ``batch_id``.
    """
    state, schema = f"{checkpoint_dir}/seen", "seq long, batch_id long"

    def write(batch: DataFrame, batch_id: int) -> None:
        low, high = batch.agg(F.min("seq"), F.max("seq")).first()
        seen = spark.read.schema(schema).parquet(state) if batch_id else spark.createDataFrame([], schema)
        seen = seen.where(F.col("batch_id") < batch_id).where(F.col("seq").isNull() | F.col("seq").between(low, high))
        fresh = batch.dropDuplicates(["seq"]).alias("line").join(seen.alias("seen"), F.expr("line.seq <=> seen.seq"), "left_anti")
        _overwrite_batch(fresh, out_dir, batch_id)
        written = spark.read.schema(schema).parquet(out_dir).where(F.col("batch_id") == batch_id)
        _overwrite_batch(written.select("seq"), state, batch_id)

    return _run(read_feed(spark, landing_dir, files_per_batch).writeStream
                .foreachBatch(write).option("checkpointLocation", checkpoint_dir)
                .trigger(availableNow=True).start())


LATE_LINE_KEYS = ["arrival_date"]
LATE_LINE_VALUES = ["lines", "late_lines", "unparsed_lines", "max_delay_hours"]


def late_line_counts(parsed: DataFrame) -> DataFrame:
    """Per arrival day: all lines, lines arriving over 24 hours after the sale, unparsed lines, longest delay."""
    # Both times carry no zone; the difference is taken without converting them.
    delay_seconds = F.timestamp_diff("SECOND", F.col("order_time"), F.col("received_at"))
    late = F.col("received_at") > F.col("order_time") + F.expr("INTERVAL 24 HOURS")
    return (parsed.groupBy(F.to_date("received_at").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(late, 1)).alias("late_lines"),
                 F.count(F.when(F.col("order_time").isNull(), 1)).alias("unparsed_lines"),
                 F.max(F.floor(delay_seconds / 3600)).cast("bigint").alias("max_delay_hours")))


def stream_late_line_monitor(spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_dir: str,
                             files_per_batch: int = 1) -> StreamingQuery:
    """Per arrival day, count lines that reach the warehouse more than a day after their sale."""
    counts = late_line_counts(parse_transactions(read_feed(spark, landing_dir, files_per_batch)))
    return _run(counts.writeStream.outputMode("update").foreachBatch(_upsert_updates(out_dir))
                .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())

