"""How busy drivers and kitchens were, from location pings and status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import distance_km, parse_location

col = F.col

TRIP_GAP_MINUTES = 30


# ---------------------------------------------------------------- drivers
def _join_pieces(pieces: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Pieces of a trip with equal ``keys`` that follow each other within the gap, made one."""
    in_time = Window.partitionBy(*keys).orderBy("started_at")
    before = F.lag(F.struct("ended_at", "last_at")).over(in_time)
    follows = F.coalesce(col("started_at") <= col("_before.ended_at") + F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(False))
    way = distance_km(col("_before.last_at.latitude"), col("_before.last_at.longitude"),
                      col("first_at.latitude"), col("first_at.longitude"))
    trips = (pieces.withColumn("_before", before).withColumn("_follows", follows)
             .withColumn("_trip", F.sum(F.when(col("_follows"), 0).otherwise(1)).over(in_time)))
    return trips.groupBy(*keys, "_trip").agg(
        F.min_by("first_at", "started_at").alias("first_at"), F.max_by("last_at", "started_at").alias("last_at"),
        F.sum(col("km") + F.when(col("_follows"), way).otherwise(0.0)).alias("km"), F.sum("pings").alias("pings"),
        F.max("ended_at").alias("ended_at"), F.min("started_at").alias("started_at")).drop("_trip")


def driver_work_log(pings: DataFrame, drivers: DataFrame, gap_minutes: int = TRIP_GAP_MINUTES) -> DataFrame:
    """One row per trip of a known driver: first and last ping, their number
    and the kilometres between them.  A trip ends where the next ping is more
    than ``gap_minutes`` away; it may cross midnight.

    Pings are first joined to trips within each day of a driver, so a driver
    with a large share of them is spread over all days; then the few trips of
    each driver are joined across midnight.  Of pings at the same moment the
    one received last counts.
    """
    located = (pings.select("driver_id", "pinged_at", "received_at", "location", F.to_date("pinged_at").alias("_day"),
                            parse_location(col("location")).alias("_at")).filter(col("_at").isNotNull())
               .join(drivers.select("driver_id"), "driver_id", "left_semi"))
    # Dealt by driver and day once: the choice of pings and the trips of a day both use it.
    moments = (located.repartition("driver_id", "_day").groupBy("driver_id", "_day", "pinged_at")
               .agg(F.max(F.struct("received_at", "location", "_at")).alias("_ping")))
    pieces = moments.select("driver_id", "_day", col("pinged_at").alias("started_at"), col("pinged_at").alias("ended_at"),
                            col("_ping._at").alias("first_at"), col("_ping._at").alias("last_at"),
                            F.lit(1).cast("long").alias("pings"), F.lit(0.0).alias("km"))
    trips = _join_pieces(_join_pieces(pieces, ["driver_id", "_day"], gap_minutes), ["driver_id"], gap_minutes)
    return trips.select("driver_id", "started_at", "ended_at", "pings", "km")


DRIVER_WORK_LOG_SQL = """
WITH plain AS (
  SELECT driver_id, pinged_at, received_at, location, try_cast(trim(split_part(location, ',', 1)) AS DOUBLE) AS lat,
         try_cast(trim(split_part(location, ',', 2)) AS DOUBLE) AS lng
  FROM driver_pings SEMI JOIN drivers USING (driver_id)
  WHERE regexp_full_match(location, ' *-?[0-9]+([.][0-9]+)? *, *-?[0-9]+([.][0-9]+)? *')),
ping AS (
  SELECT driver_id, pinged_at, radians(lat) AS lat, radians(lng) AS lng FROM plain
  WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0)
  QUALIFY row_number() OVER (PARTITION BY driver_id, pinged_at ORDER BY received_at DESC, location DESC) = 1),
step AS (
  SELECT *, coalesce(pinged_at <= lag(pinged_at) OVER w + INTERVAL 30 MINUTE, false) AS follows,
         lag(lat) OVER w AS lat0, lag(lng) OVER w AS lng0
  FROM ping WINDOW w AS (PARTITION BY driver_id ORDER BY pinged_at)),
trip AS (SELECT *, sum(CASE WHEN follows THEN 0 ELSE 1 END) OVER (PARTITION BY driver_id ORDER BY pinged_at) AS trip FROM step)
SELECT driver_id, min(pinged_at) AS started_at, max(pinged_at) AS ended_at, count(*)::BIGINT AS pings,
       sum(CASE WHEN follows THEN 2 * 6371 * asin(sqrt(least(1, pow(sin((lat - lat0) / 2), 2)
           + cos(lat) * cos(lat0) * pow(sin((lng - lng0) / 2), 2)))) ELSE 0 END) AS km
FROM trip GROUP BY driver_id, trip
"""


# ---------------------------------------------------------------- kitchens
def kitchen_load(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Per restaurant and day, the most orders in preparation at one moment and
    the first moment with that number.

    An order is in the kitchen from a 'preparing' row to its next history row;
    without a next row the end is unknown and the order is left out.  Orders
    entering and leaving at the same moment are summed before they are ordered.
    """
    steps = Window.partitionBy("order_id").orderBy("changed_at", "history_id")
    stays = (history.filter(col("order_id").isNotNull()).select("order_id", "history_id", "new_status", "changed_at")
             .withColumn("_until", F.lead("changed_at").over(steps))
             .filter((col("new_status") == "preparing") & (col("changed_at") < col("_until")))
             .join(orders.filter(col("restaurant_id").isNotNull()).select("order_id", "restaurant_id"), "order_id"))
    last_day = F.to_date(col("_until") - F.expr("INTERVAL '0.000001' SECOND"))
    daily = stays.select("restaurant_id", "changed_at", "_until", F.explode(F.sequence(F.to_date("changed_at"), last_day)).alias("day"))
    enters = F.struct(F.greatest("changed_at", col("day").cast("timestamp_ntz")).alias("moment"), F.lit(1).alias("orders"))
    leaves = F.struct(col("_until").alias("moment"), F.lit(-1).alias("orders"))
    changes = (daily.select("restaurant_id", "day", F.inline(F.array(enters, leaves))).filter(F.to_date("moment") == col("day"))
               .groupBy("restaurant_id", "day", "moment").agg(F.sum("orders").alias("_change")))
    present = F.sum("_change").over(Window.partitionBy("restaurant_id", "day").orderBy("moment"))
    return changes.withColumn("_present", present).groupBy("restaurant_id", "day").agg(
        F.max("_present").alias("peak_orders"), F.min_by("moment", F.struct(-col("_present"), "moment")).alias("peak_at"))


KITCHEN_LOAD_SQL = """
WITH step AS (SELECT order_id, new_status, changed_at AS a, lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, history_id) AS b
              FROM order_status_history),
stay AS (SELECT restaurant_id, a, b FROM step JOIN delivery_orders USING (order_id)
         WHERE new_status = 'preparing' AND a < b AND restaurant_id IS NOT NULL),
daily AS (SELECT restaurant_id, a, unnest(generate_series(a::DATE, (b - INTERVAL 1 MICROSECOND)::DATE, INTERVAL 1 DAY))::DATE AS day FROM stay),
entry AS (SELECT DISTINCT restaurant_id, day, greatest(a, day::TIMESTAMP) AS moment FROM daily),
present AS (SELECT e.restaurant_id, day, moment, count(*) AS n
            FROM entry e JOIN stay s ON s.restaurant_id = e.restaurant_id AND s.a <= moment AND moment < s.b GROUP BY ALL)
SELECT restaurant_id, day, max(n)::BIGINT AS peak_orders, arg_min(moment, (-n, moment)) AS peak_at FROM present GROUP BY ALL
"""
