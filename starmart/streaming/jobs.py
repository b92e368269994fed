"""Structured Streaming jobs over exports that keep arriving as files.

Every job reads a folder of Parquet files as a stream, keeps its progress in
a checkpoint folder, and writes through ``foreachBatch`` so that each
micro-batch is applied idempotently:

* Jobs that write each key once (orders, reviews, the sales fact) keep what
  they have seen in Spark's RocksDB state store, on the executors' disks and
  in the checkpoint folder. A micro-batch looks up its own keys only, so its
  cost doesn't grow with the table written, and no row is dropped for arriving
  late.
* Aggregating jobs (daily revenue, sliding order windows) keep their state
  in Spark's state store, whose size is bounded by the calendar (days or
  windows), not by the number of rows; every micro-batch rewrites the small
  result table as a new version, so late rows update the day or window they
  belong to. No watermark is set, because no row may be dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.parsing import parse_timestamp
from starmart.plans.fact import ORDER_TIMES, delivery_measures
from starmart.sources.schemas import MONEY, STAGING_SCHEMAS
from starmart.sources.store import TableStore


ARRIVAL = "_arrival"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_SETTINGS = {"spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
                  "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}


def read_stream(spark: SparkSession, source_dir: str, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    """A staging table arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(STAGING_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str,
           output_mode: str = "append", available_now: bool = True,
           processing_time: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def with_arrival(stream: DataFrame) -> DataFrame:
    """Add when each row arrived: its file's time and name, and its place in the file."""
    return stream.withColumn(ARRIVAL, F.struct("_metadata.file_modification_time", "_metadata.file_name",
                                               "_metadata.row_index"))


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams started from now on keep their state in RocksDB.

    A micro-batch saves the changes it made to the state, not the state's
    files, and writes a key without first reading it to count the keys. A
    session's own settings for either are kept.
    """
    if not spark.conf.get(STATE_STORE, "").endswith("RocksDBStateStoreProvider"):
        spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    for name, value in STATE_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def first_arrivals(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row that arrived first, and the times of its first and its latest micro-batch.

    ``stream`` carries the rows' arrival (see :func:`with_arrival`). Within a
    micro-batch ``current_timestamp`` is one fixed time, also when it is replayed.
    """
    columns = [c for c in stream.columns if c != ARRIVAL]
    timed = stream.withColumn("_batch_time", F.current_timestamp())
    return timed.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(
        F.min_by(F.struct(*columns), F.struct("_batch_time", ARRIVAL)).alias("first"),
        F.min("_batch_time").alias("first_seen"), F.max("_batch_time").alias("last_seen"))


def _is_first_attempt(spark: SparkSession, attempts_dir: str, batch_id: int) -> bool:
    """Record that a micro-batch starts to write; False if it had started before."""
    try:
        spark.range(1).coalesce(1).write.parquet(f"{attempts_dir}/{batch_id}")
    except AnalysisException:
        return False
    return True


def _append_new(sink_dir: str, checkpoint_dir: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """Append the keys first seen in a micro-batch; expects :func:`first_arrivals` in update mode.

    Only a micro-batch that is replayed, as a stop may have cut its first
    attempt short, compares its keys with those in the sink.
    """
    def handler(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter("first_seen = last_seen").select("first.*")
        if not _is_first_attempt(batch.sparkSession, f"{checkpoint_dir.rstrip('/')}/attempts", batch_id):
            try:
                rows = rows.join(batch.sparkSession.read.parquet(sink_dir).select(*keys), keys, "left_anti")
            except AnalysisException:
                pass  # nothing had been written
        rows.write.mode("append").parquet(sink_dir)
    return handler


def _start_table(df: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Append each row of ``df`` once to the Parquet table at ``table_dir``, whose log names the finished files."""
    writer = df.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def parsed_orders(orders: DataFrame) -> DataFrame:
    """Orders with their five times parsed as zone-less timestamps."""
    return orders.select("order_id", "customer_id", "order_status",
                         *[parse_timestamp(src).alias(dst) for src, dst in ORDER_TIMES.items()],
                         *[c for c in orders.columns if c == ARRIVAL])


def start_order_ingest(spark: SparkSession, source_dir: str, sink_dir: str,
                       checkpoint_dir: str, *, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Append each arriving order once to the staging table at ``sink_dir``.

    Dates are parsed on the way in. An order id seen before is not written
    again, also when a micro-batch is replayed after a restart; of several rows
    with one id, the first to arrive is written.
    """
    keep_state_on_disk(spark)
    orders = parsed_orders(with_arrival(read_stream(spark, source_dir, "purchases", files_per_batch)))
    return _start(first_arrivals(orders, ["order_id"]), _append_new(sink_dir, checkpoint_dir, ["order_id"]),
                  checkpoint_dir, output_mode="update", available_now=available_now)


def start_review_landing(spark: SparkSession, source_dir: str, sink_dir: str,
                         checkpoint_dir: str, *, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Append each review, identified by ``(review_id, order_id)``, once.

    Repeated deliveries are copies, so the state holds keys only, no texts.
    """
    keep_state_on_disk(spark)
    reviews = read_stream(spark, source_dir, "order_reviews", files_per_batch)
    return _start_table(reviews.dropDuplicates(["review_id", "order_id"]), sink_dir, checkpoint_dir, available_now)


def sales_as_they_arrive(orders: DataFrame, items: DataFrame, buyers: DataFrame, sellers: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Fact rows with their natural ids, from ``orders`` and ``items``, either as tables or as streams.

    Keeps the items that the sales fact keeps: those of an order with a
    purchase time, a status and a known customer, with a known product and seller.
    """
    purchased, delivered, estimated = (parse_timestamp(c) for c in (
        "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"))
    orders = orders.select("order_id", "customer_id", F.col("order_status").alias("status"),
                           F.to_date(purchased).alias("purchase_date"),
                           *[c.alias(n) for n, c in delivery_measures(purchased, delivered, estimated).items()])
    orders = (orders.filter(F.col("purchase_date").isNotNull() & F.col("status").isNotNull())
              .join(buyers.select("customer_id"), "customer_id", "left_semi"))
    items = (items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
             .join(products.select("product_id"), "product_id", "left_semi")
             .join(sellers.select("seller_id"), "seller_id", "left_semi"))
    return items.join(orders, "order_id").select(
        "order_id", "order_item_id", "customer_id", "product_id", "seller_id", "status", "purchase_date",
        F.col("price").alias("unit_price"), F.col("freight_value").alias("freight"),
        (F.col("price") + F.col("freight_value")).cast(MONEY).alias("total_amount"), "delivery_days", "days_late")


def start_fact_sales(spark: SparkSession, orders_dir: str, items_dir: str, tables: dict[str, DataFrame],
                     table_dir: str, checkpoint_dir: str, *, files_per_batch: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Append each sale once to the table at ``table_dir``, as soon as its order and its item are both there.

    ``tables`` holds ``buyers``, ``sellers`` and ``products``. Orders and items
    wait for each other in the state store without a time limit, as either may
    be the first to arrive and none may be lost for being late.
    """
    keep_state_on_disk(spark)
    sales = sales_as_they_arrive(read_stream(spark, orders_dir, "purchases", files_per_batch),
                                 read_stream(spark, items_dir, "order_items", files_per_batch),
                                 tables["buyers"], tables["sellers"], tables["products"])
    return _start_table(sales, table_dir, checkpoint_dir, available_now)


def _publish_snapshot(table_root: str, name: str) -> Callable[[DataFrame, int], None]:
    def handler(batch: DataFrame, _batch_id: int) -> None:
        TableStore(batch.sparkSession, table_root).publish({name: batch})
    return handler


def daily_revenue(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """Items and revenue per purchase date for items whose order has a purchase time."""
    days = (purchases.select("order_id", F.to_date(parse_timestamp("order_purchase_timestamp"))
                             .alias("purchase_date"))
            .filter(F.col("purchase_date").isNotNull()))
    return (items.join(days, "order_id")
            .groupBy("purchase_date")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.sum(F.col("price") + F.col("freight_value")).alias("revenue")))


def start_daily_revenue(spark: SparkSession, source_dir: str, purchases: DataFrame,
                        table_root: str, checkpoint_dir: str, *,
                        files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Keep a daily items/revenue table current as order items stream in.

    Items are joined to the (static) purchases table; the running totals per
    day live in the state store and the whole daily table is republished
    after every micro-batch under ``table_root`` (table ``daily_revenue``).
    """
    items = read_stream(spark, source_dir, "order_items", files_per_batch)
    return _start(daily_revenue(items, purchases), _publish_snapshot(table_root, "daily_revenue"),
                  checkpoint_dir, output_mode="complete", available_now=available_now)


def order_windows(orders: DataFrame, length: str = "7 days", slide: str = "1 day") -> DataFrame:
    """Orders per sliding event-time window over the parsed purchase time."""
    timed = orders.select(parse_timestamp("order_purchase_timestamp").alias("purchased_at")) \
        .filter(F.col("purchased_at").isNotNull())
    return (timed.groupBy(F.window("purchased_at", length, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "orders"))


def start_order_windows(spark: SparkSession, source_dir: str, table_root: str,
                        checkpoint_dir: str, *, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Count orders in 7-day windows sliding by a day, kept current as orders arrive.

    Windows start at every midnight; each order falls into seven of them.
    """
    orders = read_stream(spark, source_dir, "purchases", files_per_batch)
    return _start(order_windows(orders), _publish_snapshot(table_root, "order_windows"),
                  checkpoint_dir, output_mode="complete", available_now=available_now)
