"""What positions tell: how near a driver came to the customer, and which
restaurants deliver to an address.

Both joins have no equal key of their own, so rows meet in cells: pings and
trips in hours of a driver, addresses and restaurants in cubes of space.  The
exact condition is checked on the pairs that meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_KM, distance_km, known_position, on_sphere, parse_location
from ..functions.predicates import is_true

col = F.col

TRIP_CELL_SECONDS = 3600
_SLACK_KM = 1e-3  # far above rounding errors of a position on the sphere


# ---------------------------------------------------------------- proof of delivery
def proof_of_delivery(orders: DataFrame, history: DataFrame, pings: DataFrame, addresses: DataFrame) -> DataFrame:
    """For each delivered order with a driver: when the driver left, how many of
    the driver's pings fall in the trip, the last of them, and how near the
    nearest came to the customer's address.

    A trip lies in every hour it touches and a ping in one, so they join on
    driver and hour; a driver with a large share of the pings is spread over
    all hours.  Repeated pings count once, and one may serve several orders.
    """
    hour = lambda ts: F.floor(F.unix_seconds(ts.cast("timestamp")) / TRIP_CELL_SECONDS)
    left = (history.filter(col("new_status") == "out_for_delivery").groupBy("order_id")
            .agg(F.max("changed_at").alias("left_at")))
    places = addresses.filter(known_position(col("latitude"), col("longitude"))).select(
        "address_id", col("latitude").cast("double").alias("_lat"), col("longitude").cast("double").alias("_lng"))
    trips = (orders.filter((col("order_status") == "delivered") & (col("delivery_type") == "delivery")
                           & col("driver_id").isNotNull() & col("delivered_at").isNotNull())
             .select("order_id", "driver_id", "address_id", "delivered_at")
             .join(left, "order_id", "left").join(places, "address_id", "left"))
    # A trip without any hour stays as one row that meets no ping.
    hours = trips.withColumn("_hour", F.explode_outer(F.when(
        col("left_at") <= col("delivered_at"), F.sequence(hour(col("left_at")), hour(col("delivered_at"))))))
    # Dealt by driver and hour once: both the distinct rows and the join use it.
    located = (pings.select("driver_id", "pinged_at", "location", hour(col("pinged_at")).alias("_hour"))
               .filter(parse_location(col("location")).isNotNull()).repartition("driver_id", "_hour").distinct()
               .withColumn("_at", parse_location(col("location"))))
    ping = located.select(col("driver_id").alias("_driver"), col("_hour").alias("_ping_hour"), "pinged_at", "_at")
    during = ((col("driver_id") == col("_driver")) & (col("_hour") == col("_ping_hour"))
              & col("pinged_at").between(col("left_at"), col("delivered_at")))
    return hours.join(ping, during, "left").groupBy("order_id", "driver_id", "left_at").agg(
        F.count("pinged_at").alias("pings"), F.max("pinged_at").alias("last_ping_at"),
        F.min(distance_km(col("_at.latitude"), col("_at.longitude"), col("_lat"), col("_lng"))).alias("closest_km"))


PROOF_OF_DELIVERY_SQL = """
WITH trip AS (
  SELECT o.order_id, o.driver_id, o.delivered_at, h.left_at, radians(a.latitude::DOUBLE) AS lat, radians(a.longitude::DOUBLE) AS lng
  FROM delivery_orders o
  LEFT JOIN (SELECT order_id, max(changed_at) AS left_at FROM order_status_history
             WHERE new_status = 'out_for_delivery' GROUP BY order_id) h USING (order_id)
  LEFT JOIN (SELECT * FROM addresses WHERE latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180) a
    USING (address_id)
  WHERE o.order_status = 'delivered' AND o.delivery_type = 'delivery' AND o.driver_id IS NOT NULL AND o.delivered_at IS NOT NULL),
plain AS (
  SELECT DISTINCT driver_id, pinged_at, location FROM driver_pings
  WHERE regexp_full_match(location, ' *-?[0-9]+([.][0-9]+)? *, *-?[0-9]+([.][0-9]+)? *')),
ping AS (
  SELECT driver_id, pinged_at, trim(split_part(location, ',', 1))::DOUBLE AS lat, trim(split_part(location, ',', 2))::DOUBLE AS lng
  FROM plain),
used AS (SELECT driver_id, pinged_at, radians(lat) AS lat, radians(lng) AS lng FROM ping
         WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0))
SELECT t.order_id, t.driver_id, t.left_at, count(p.pinged_at)::BIGINT AS pings, max(p.pinged_at) AS last_ping_at,
       min(2 * 6371 * asin(sqrt(least(1, pow(sin((t.lat - p.lat) / 2), 2) + cos(p.lat) * cos(t.lat) * pow(sin((t.lng - p.lng) / 2), 2)))))
         FILTER (t.lat IS NOT NULL AND p.lat IS NOT NULL) AS closest_km
FROM trip t LEFT JOIN used p ON p.driver_id = t.driver_id AND p.pinged_at >= t.left_at AND p.pinged_at <= t.delivered_at
GROUP BY t.order_id, t.driver_id, t.left_at
"""


# ---------------------------------------------------------------- delivery coverage
def delivery_coverage(addresses: DataFrame, restaurants: DataFrame) -> DataFrame:
    """For each address, how many active restaurants deliver there, and the
    nearest of them; NULL where the address has no known position.

    Space is cut into cubes, in sizes that double.  A restaurant uses cubes at
    least as wide as its whole reach, so it touches eight at most however far
    it delivers; an address lies in one cube of each size in use.  Cubes know
    no date line and no poles.
    """
    size = F.greatest(F.ceil(F.log2(2 * (col("delivery_radius") + _SLACK_KM))), F.lit(0)).cast("int")
    axes = ["_x", "_y", "_z"]
    active = restaurants.filter(is_true(col("is_active")) & known_position(col("latitude"), col("longitude")) & (col("delivery_radius") >= 0))
    places = active.select("restaurant_id", col("delivery_radius").alias("_reach"), size.alias("_size"),
                           F.least(col("delivery_radius").cast("double"), F.lit(4 * EARTH_KM)).alias("_km"),
                           col("latitude").alias("_lat"), col("longitude").alias("_lng"),
                           *[c.alias(a) for a, c in zip(axes, on_sphere(col("latitude"), col("longitude")))])
    for axis in axes:
        cube = lambda offset: F.floor((col(axis) + offset) / F.pow(F.lit(2.0), col("_size")))
        places = places.withColumn(axis, F.explode(F.sequence(cube(-col("_km") - _SLACK_KM), cube(col("_km") + _SLACK_KM))))
    sizes = [r[0] for r in active.select(size).distinct().collect()]  # at most one for each doubling of the reach
    known = known_position(col("latitude"), col("longitude"))
    spots = addresses.select("address_id", known.alias("_known"), "latitude", "longitude", F.explode_outer(
        F.when(known, F.array(*map(F.lit, sizes)).cast("array<int>"))).alias("_cube_size"))
    spots = spots.select("*", *[F.floor(c / F.pow(F.lit(2.0), col("_cube_size"))).alias("_cube" + a)
                                for a, c in zip(axes, on_sphere(col("latitude"), col("longitude")))])
    far = distance_km(col("latitude"), col("longitude"), col("_lat"), col("_lng"))
    within = (col("_cube_size") == col("_size")) & (far <= col("_reach"))
    for axis in axes:
        within &= col("_cube" + axis) == col(axis)
    nearest = F.min(F.when(col("restaurant_id").isNotNull(), F.struct(far.alias("km"), "restaurant_id")))
    return (spots.join(places, within, "left").groupBy("address_id", "_known")
            .agg(F.count("restaurant_id").alias("_count"), nearest.alias("_nearest"))
            .select("address_id", F.when(col("_known"), col("_count")).alias("restaurants_in_reach"),
                    col("_nearest.restaurant_id").alias("nearest_restaurant_id"), col("_nearest.km").alias("nearest_km")))


DELIVERY_COVERAGE_SQL = """
WITH a AS (SELECT address_id, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lng FROM addresses
           WHERE latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180),
r AS (SELECT restaurant_id, delivery_radius, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lng FROM restaurants
      WHERE is_active AND latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180),
pair AS (
  SELECT address_id, restaurant_id, delivery_radius,
         2 * 6371 * asin(sqrt(least(1, pow(sin((r.lat - a.lat) / 2), 2) + cos(a.lat) * cos(r.lat) * pow(sin((r.lng - a.lng) / 2), 2)))) AS km
  FROM a CROSS JOIN r),
near AS (SELECT address_id, count(*) AS n, arg_min(restaurant_id, (km, restaurant_id)) AS nearest, min(km) AS km
         FROM pair WHERE km <= delivery_radius GROUP BY address_id)
SELECT s.address_id, CASE WHEN a.address_id IS NOT NULL THEN coalesce(n, 0) END::BIGINT AS restaurants_in_reach,
       nearest AS nearest_restaurant_id, near.km AS nearest_km
FROM addresses s LEFT JOIN a USING (address_id) LEFT JOIN near USING (address_id)
"""
