"""Streaming jobs that survive restarts and never lose a late row.

Each batch first writes its rows to a table of their own, in folders by month and sorted by day. What a
batch changes is then worked out from the stored rows of the days it touches: resent rows carry the same
time as the first copy, so a day holds all that is needed to drop copies, to count, and to match. Late
rows only make their own day count anew. Spark keeps no state between batches, whatever the
number of ids seen, and the work of a batch follows the days it touches.

Everything is written as numbered versions (see :mod:`storefront.sources.versioned`), one for each
batch, so a batch that Spark repeats after a crash changes nothing. Run a job again on the same
folders and it goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.sources import versioned
from storefront.sources.schemas import ORDERS, PAGEVIEWS, TABLES
from storefront.streaming.sources import run_batches, stream_table

DAY, MONTH = T.StructField("day", T.DateType()), T.StructField("month", T.DateType())


def _days_of(rows: DataFrame) -> list:
    """The distinct days of a batch: a few numbers, however many rows it has."""
    return [r.day for r in rows.select("day").distinct().collect()]


def _on(days: list) -> Column:
    """Rows of the given days; the months prune folders, and the days parts of files."""
    return F.col("month").isin(sorted({d.replace(day=1) for d in days})) & F.col("day").isin(days)


def _by_month(rows: DataFrame) -> DataFrame:
    """Rows with their month, in a few files a month: large months are split, small ones share a task."""
    return rows.withColumn("month", F.trunc("day", "month")).hint("rebalance", "month").sortWithinPartitions("month", "day")


def ingest_pageviews(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append each page view once, by id, to a table split by month; return the table."""
    schema = T.StructType([*PAGEVIEWS.fields, DAY, MONTH])

    def append(batch: DataFrame, number: int) -> None:
        batch = batch.withColumn("day", F.to_date("created_at"))
        written = versioned.read_versions(spark, table_path, schema, upto=number - 1)
        new = batch.dropDuplicates(["website_pageview_id"])
        if written.take(1):
            new = new.join(written.where(_on(_days_of(batch))).select("website_pageview_id"), "website_pageview_id", "left_anti")
        versioned.write_version(_by_month(new).select(*schema.names), table_path, number, ("month",))
        versioned.merge_versions(spark, table_path, schema, number, _by_month, ("month",))

    run_batches(stream_table(spark, source, "website_pageviews", files_per_batch), checkpoint, append)
    return versioned.read_versions(spark, table_path, schema).select(*PAGEVIEWS.names)


def _newest_of_day(counts: DataFrame) -> DataFrame:
    """The rows that the last version counting a day has of it."""
    return counts.withColumn("newest", F.max("v").over(Window.partitionBy("day"))).where("v = newest").drop("newest")


def _count_by_day(
    spark: SparkSession,
    source: str,
    table: str,
    base: str,
    checkpoint: str,
    files_per_batch: int | None,
    count: Callable[[DataFrame], DataFrame],
    fields: list[T.StructField],
) -> DataFrame:
    """Keep ``count(rows)`` for every day of a stream; each batch counts the days it touches anew.

    ``count`` gets the table's rows, copies included, with their ``day``, and returns ``day``
    and ``fields``.
    """
    stored, schema = T.StructType([*TABLES[table][0].fields, DAY, MONTH]), T.StructType([DAY, *fields])

    def update(batch: DataFrame, number: int) -> None:
        batch = batch.withColumn("day", F.to_date("created_at"))
        versioned.write_version(_by_month(batch), f"{base}/rows", number, ("month",))
        rows = versioned.read_versions(spark, f"{base}/rows", stored, upto=number)
        days = _days_of(rows.where(versioned.of_version(number)))
        versioned.write_version(count(rows.where(_on(days))).select(*schema.names), f"{base}/counts", number)
        versioned.merge_versions(spark, f"{base}/rows", stored, number, _by_month, ("month",))
        versioned.merge_versions(spark, f"{base}/counts", schema, number, _newest_of_day)

    run_batches(stream_table(spark, source, table, files_per_batch), checkpoint, update)
    return _newest_of_day(versioned.read_versions(spark, f"{base}/counts", schema)).drop("v")


def daily_source_sessions(
    spark: SparkSession, source: str, base: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running distinct sessions per (day, utm_source); late sessions update their day."""

    def count(rows: DataFrame) -> DataFrame:
        return rows.select("day", "utm_source", "website_session_id").distinct().groupBy("day", "utm_source").agg(F.count(F.lit(1)).alias("sessions"))

    fields = [T.StructField("utm_source", T.StringType()), T.StructField("sessions", T.LongType())]
    return _count_by_day(spark, source, "website_sessions", base, checkpoint, files_per_batch, count, fields)


def hourly_revenue(
    spark: SparkSession, source: str, base: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Orders and revenue per clock hour of order time, each order counted once."""

    def count(rows: DataFrame) -> DataFrame:
        orders = rows.select("day", "order_id", F.window("created_at", "1 hour")["start"].alias("window_start"), "price_usd").distinct()
        return orders.groupBy("day", "window_start").agg(F.count(F.lit(1)).alias("orders"), F.sum("price_usd").alias("revenue"))

    fields = [T.StructField("window_start", T.TimestampNTZType()), T.StructField("orders", T.LongType()), T.StructField("revenue", T.DecimalType(22, 2))]
    hours = _count_by_day(spark, source, "store_orders", base, checkpoint, files_per_batch, count, fields)
    return hours.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "orders", "revenue")


def daily_page_views(
    spark: SparkSession, source: str, base: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Distinct views and viewing sessions per (day, URL as stored).

    Views fold to one row per session and page before they meet under their page, so a crawler's
    views of one page are spread over many tasks.
    """

    def count(rows: DataFrame) -> DataFrame:
        page = ["day", "pageview_url"]
        views = rows.select(*page, "website_session_id", "website_pageview_id").distinct()
        sessions = views.groupBy(*page, "website_session_id").agg(F.count(F.lit(1)).alias("views"))
        return sessions.groupBy(*page).agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("sessions"))

    fields = [T.StructField("pageview_url", T.StringType()), T.StructField("views", T.LongType()), T.StructField("sessions", T.LongType())]
    return _count_by_day(spark, source, "website_pageviews", base, checkpoint, files_per_batch, count, fields)


def rolling_visitors(
    spark: SparkSession, source: str, base: str, checkpoint: str, files_per_batch: int | None = None, days: int = 28, log2_size: int = 14
) -> DataFrame:
    """Sessions of each day, and estimated distinct visitors of it and the ``days`` - 1 calendar days before.

    Each batch of sessions leaves one small summary for each of its days: a count and a sketch of its
    visitors. Sketches merge, so late rows just add another, and no session is ever read again.
    The standard error is 1.04 / sqrt(2 ** ``log2_size``), below 1%.
    """
    schema = T.StructType.fromDDL("day date, sessions bigint, visitors binary")

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day").agg(F.sum("sessions").alias("sessions"), F.hll_union_agg("visitors").alias("visitors"))

    def summarise(batch: DataFrame, number: int) -> None:
        sessions = batch.select("website_session_id", "user_id", F.to_date("created_at").alias("day")).distinct()
        summary = sessions.groupBy("day").agg(F.count(F.lit(1)).alias("sessions"), F.hll_sketch_agg("user_id", log2_size).alias("visitors"))
        versioned.write_version(summary, base, number)
        versioned.merge_versions(spark, base, schema, number, fold)

    run_batches(stream_table(spark, source, "website_sessions", files_per_batch), checkpoint, summarise)
    # one row a day from here on
    number = F.date_diff("day", F.lit("1970-01-01").cast("date"))
    window = Window.orderBy(number).rangeBetween(1 - days, 0)
    daily = fold(versioned.read_versions(spark, base, schema))
    return daily.select("day", "sessions", F.hll_sketch_estimate(F.hll_union_agg("visitors").over(window)).alias("visitors"))


def _pairs(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order with its session, if placed within a day of the session's start."""
    s = sessions.select("website_session_id", F.col("at").alias("session_at")).distinct()
    o = orders.select("website_session_id", "order_id", F.col("at").alias("order_at")).distinct()
    within: Column = F.col("order_at").between(F.col("session_at"), F.col("session_at") + F.expr("INTERVAL 1 DAY"))
    minutes = F.timestamp_diff("MINUTE", F.col("session_at"), F.col("order_at")).cast("bigint")
    return s.join(o, "website_session_id").where(within).select(
        "website_session_id", "order_id", "session_at", "order_at", minutes.alias("minutes_to_order")
    )


def session_order_match(
    spark: SparkSession,
    sessions_source: str,
    orders_source: str,
    base: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Pair each order with its session when placed within one day of the session start.

    Both tables run as one stream. A batch's sessions are matched with all stored orders of their
    own day and the next, and its orders with all stored sessions of their day and the one before:
    whichever of the two comes last, and however late, finds the other.
    """
    sessions = stream_table(spark, sessions_source, "website_sessions", files_per_batch)
    orders = stream_table(spark, orders_source, "store_orders", files_per_batch)
    day = F.to_date("created_at").alias("day")
    both = sessions.select("website_session_id", F.lit(None).cast("bigint").alias("order_id"), F.col("created_at").alias("at"), day).unionByName(
        orders.select("website_session_id", "order_id", F.col("created_at").alias("at"), day)
    )
    found = T.StructType.fromDDL(
        "website_session_id bigint, order_id bigint, session_at timestamp_ntz, order_at timestamp_ntz, minutes_to_order bigint"
    )

    stored_schema = T.StructType([*both.schema.fields, MONTH])

    def match(batch: DataFrame, number: int) -> None:
        versioned.write_version(_by_month(batch), f"{base}/rows", number, ("month",))
        rows = versioned.read_versions(spark, f"{base}/rows", stored_schema, upto=number)
        new = rows.where(versioned.of_version(number))

        def stored(kind: str, step: int) -> DataFrame:
            days = _days_of(new.where(f"order_id is {'not ' if kind == 'sessions' else ''}null"))
            near = {d + timedelta(days=k) for d in days for k in (0, step)}
            return rows.where(_on(sorted(near))).where(f"order_id is {'not ' if kind == 'orders' else ''}null")

        pairs = _pairs(new.where("order_id is null"), stored("orders", 1)).unionByName(_pairs(stored("sessions", -1), new.where("order_id is not null")))
        versioned.write_version(pairs.distinct(), f"{base}/pairs", number)
        versioned.merge_versions(spark, f"{base}/rows", stored_schema, number, _by_month, ("month",))
        versioned.merge_versions(spark, f"{base}/pairs", found, number, lambda rows: rows.drop("v").distinct())

    run_batches(both, checkpoint, match)
    return versioned.read_versions(spark, f"{base}/pairs", found).select(*found.names).distinct()


def upsert_orders(
    spark: SparkSession, source: str, base: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Merge the order stream, batch by batch in file order, into a table keyed by order_id.

    Each batch is appended with the place of its rows in the stream, and the table's row of an id is
    the one with the last place: of the newest batch, there of the newest file, there the last row.
    Merging old batches keeps only those rows.
    """
    place = T.StructType.fromDDL("batch bigint, file_time timestamp, file string, row bigint")
    schema = T.StructType([*ORDERS.fields, T.StructField("place", place)])
    at = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    orders = stream_table(spark, source, "store_orders", files_per_batch).select(*ORDERS.names, at.alias("at"))

    def last_rows(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_id").agg(F.max_by(F.struct(*schema.names), "place").alias("row")).select("row.*")

    def append(batch: DataFrame, number: int) -> None:
        placed = batch.withColumn("place", F.struct(F.lit(number).cast("bigint"), "at.*").cast(place))
        versioned.write_version(last_rows(placed), base, number)
        versioned.merge_versions(spark, base, schema, number, last_rows)

    run_batches(orders, checkpoint, append)
    return last_rows(versioned.read_versions(spark, base, schema)).select(*ORDERS.names)
