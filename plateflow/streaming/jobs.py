"""Structured Streaming versions of the live feeds.

Every stream is checkpointed and writes through an idempotent
``foreachBatch`` sink (one folder per batch id), so a restart replays the
unfinished batch over its own earlier attempt.  No stream drops late data:
the state of each stream is bounded by its key space (days, drivers, orders,
request ids), not by time, so none needs a watermark to stay correct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ids, intake, lifecycle
from ..session import materialize
from ..sources.requests import parse_order_requests
from ..sources.schemas import SCHEMAS
from .sinks import batch_path, batch_writer, latest_per_key, read_batches, run_available

col = F.col


def read_feed(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed as a stream of Parquet files with the declared schema.

    ``source`` is a folder of files, or a table: one ``.parquet`` file or a
    ``.parquet`` folder of part files.  Its name may hold ``*``.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, slash, name = source.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and "*" not in name:
        name = f"{{{name}}}"  # a file stream takes a single file only by a pattern
    return reader.parquet(folder + slash + name)


# ---------------------------------------------------------------- daily revenue
def stream_daily_revenue(spark: SparkSession, source: str, output_root: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Running order count and revenue per calendar day, in update mode."""
    orders = read_feed(spark, source, "delivery_orders", max_files_per_trigger)
    daily = (orders.filter(col("created_at").isNotNull())
             .groupBy(F.to_date("created_at").alias("order_date"))
             .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast("decimal(20,2)")
                  .alias("daily_revenue")))
    run_available(daily, f"{output_root}/_checkpoint", batch_writer(f"{output_root}/days"))


def daily_revenue_view(spark: SparkSession, output_root: str) -> DataFrame:
    return latest_per_key(read_batches(spark, f"{output_root}/days"), ["order_date"])


# ---------------------------------------------------------------- driver locations
def stream_driver_locations(spark: SparkSession, source: str, drivers: DataFrame, output_root: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Latest valid ping per known driver and the count of its valid pings,
    in update mode.  A late ping can never replace a newer one because the
    state keeps the greatest (pinged_at, received_at, location)."""
    pings = read_feed(spark, source, "driver_pings", max_files_per_trigger)
    valid = (pings.filter(col("location").isNotNull() & (F.trim(col("location")) != ""))
             .join(drivers.select("driver_id"), "driver_id", "inner"))
    latest = valid.groupBy("driver_id").agg(
        F.max(F.struct("pinged_at", "received_at", "location")).alias("_w"), F.count(F.lit(1)).alias("pings"))
    shaped = latest.select("driver_id", col("_w.location").alias("location"), col("_w.pinged_at").alias("pinged_at"),
                           "pings")
    run_available(shaped, f"{output_root}/_checkpoint", batch_writer(f"{output_root}/drivers"))


def driver_locations_view(spark: SparkSession, output_root: str) -> DataFrame:
    return latest_per_key(read_batches(spark, f"{output_root}/drivers"), ["driver_id"])


# ---------------------------------------------------------------- order status
def current_statuses(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Status and change counts per known order after its 'status' requests.

    An order's state is its set of distinct requests, refolded in request
    order, so late and repeated events give the in-order answer.
    """
    reqs = (actions.filter(col("action") == "status")
            .join(orders.select("order_id", col("order_status").alias("_stored")), "order_id", "inner")
            .withColumn("_batch_at", F.current_timestamp()))
    kept = reqs.groupBy("order_id").agg(
        # The order's status as it was when its first request came; the table may have taken over later ones since.
        F.min(F.struct("_batch_at", col("_stored").isNull().alias("_missing"), "_stored")).alias("_first"),
        F.collect_set(F.struct("requested_at", "request_id", col("status").alias("target"))).alias("_requests"))

    def state(status, accepted, rejected, last_change_at):
        return F.struct(status.alias("status"), accepted.alias("accepted_changes"), rejected.alias("rejected_changes"),
                        last_change_at.alias("last_change_at"))

    def step(now, request):
        legal = lifecycle.is_legal_move(now["status"], request["target"])
        return state(F.when(legal, request["target"]).otherwise(now["status"]),
                     now["accepted_changes"] + legal.cast("long"), now["rejected_changes"] + (~legal).cast("long"),
                     F.when(legal, request["requested_at"]).otherwise(now["last_change_at"]))

    start = state(col("_first._stored"), F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(None).cast("timestamp_ntz"))
    return kept.select("order_id", F.aggregate(F.array_sort("_requests"), start, step).alias("_now")).select("order_id", "_now.*")


def stream_order_status(spark: SparkSession, source: str, orders: DataFrame, output_root: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Current status per known order from the 'status' requests of the
    action feed, with per-order state kept across batches."""
    actions = read_feed(spark, source, "order_actions", max_files_per_trigger)
    run_available(current_statuses(actions, orders), f"{output_root}/_checkpoint", batch_writer(f"{output_root}/orders"))


def order_status_view(spark: SparkSession, output_root: str) -> DataFrame:
    return latest_per_key(read_batches(spark, f"{output_root}/orders"), ["order_id"])


# ---------------------------------------------------------------- order intake
def _id_offsets(spark: SparkSession, output_root: str, batch_id: int) -> tuple[int, int]:
    """Lines and history rows written by the batches before ``batch_id``,
    from the one-row count file each finished batch leaves."""
    counts = read_batches(spark, f"{output_root}/counts")
    if counts is None:
        return 0, 0
    row = counts.filter(col("batch_id") < batch_id).agg(F.sum("lines"), F.sum("history")).first()
    return int(row[0] or 0), int(row[1] or 0)


def _intake_batch(spark: SparkSession, tables: dict[str, DataFrame], output_root: str,
                  line_base: int, history_base: int):
    """foreachBatch body: the batch's new requests are validated, priced and
    placed; every output of batch n lands in its batch n folder, and the
    count file is written last, marking the batch finished."""
    def run(new: DataFrame, batch_id: int) -> None:
        new = materialize(new)
        parsed = parse_order_requests(new)
        assessed = materialize(intake.assess_orders(parsed, tables["customers"], tables["restaurants"],
                                                    tables["addresses"], tables["menu_items"]))
        out = intake.place_orders(assessed, parsed, tables["menu_items"], tables["delivery_orders"])
        lines_before, history_before = _id_offsets(spark, output_root, batch_id)
        lines = materialize(ids.assign_ids(out["order_items"], [col("request_id").asc(), col("pos").asc()],
                                           line_base + lines_before, "order_item_id").drop("request_id", "pos"))
        hist = materialize(ids.assign_ids(out["order_status_history"],
                                          [col("changed_at").asc(), col("order_id").asc()],
                                          history_base + history_before, "history_id"))
        for name, frame in (("result", out["result"]), ("delivery_orders", out["orders"]), ("order_items", lines),
                            ("order_status_history", hist), ("rejects", out["rejects"])):
            frame.write.mode("overwrite").parquet(batch_path(f"{output_root}/{name}", batch_id))
        spark.createDataFrame([(lines.count(), hist.count())], "lines long, history long") \
            .write.mode("overwrite").parquet(batch_path(f"{output_root}/counts", batch_id))
    return run


def stream_order_intake(spark: SparkSession, source: str, tables: dict[str, DataFrame], output_root: str,
                        max_files_per_trigger: int | None = None) -> None:
    """The order intake job over the request feed: each distinct request is
    handled exactly once, however late or often it is redelivered.

    Redelivered copies are dropped by the stream's own state store
    (``dropDuplicates`` on request_id, kept without a watermark because a
    copy may arrive at any age); the state is versioned with the batches, so
    a replayed batch sees exactly the requests it saw the first time.
    """
    feed = read_feed(spark, source, "order_requests", max_files_per_trigger).dropDuplicates(["request_id"])
    line_base = ids.next_id(tables["order_items"], "order_item_id")
    history_base = ids.next_id(tables["order_status_history"], "history_id")
    run_available(feed, f"{output_root}/_checkpoint",
                  _intake_batch(spark, tables, output_root, line_base, history_base), output_mode="append")


def order_intake_view(spark: SparkSession, output_root: str) -> DataFrame:
    """Results of the finished batches: those whose count file is there."""
    results, finished = (read_batches(spark, f"{output_root}/{name}") for name in ("result", "counts"))
    done = results.limit(0) if finished is None else results.join(finished.select("batch_id"), "batch_id", "left_semi")
    return done.drop("batch_id")


STREAM_DAILY_REVENUE_SQL = """
SELECT CAST(created_at AS DATE) AS order_date, count(*)::BIGINT AS order_count, sum(total_amount) AS daily_revenue
FROM delivery_orders WHERE created_at IS NOT NULL GROUP BY 1
"""

STREAM_DRIVER_LOCATIONS_SQL = """
WITH valid AS (SELECT p.* FROM driver_pings p JOIN drivers d ON p.driver_id = d.driver_id
               WHERE p.location IS NOT NULL AND trim(p.location) <> '')
SELECT driver_id, arg_max(location, (pinged_at, received_at, location)) AS location, max(pinged_at) AS pinged_at,
       count(*)::BIGINT AS pings
FROM valid GROUP BY driver_id
"""
