"""Positions on the earth, taken as a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0

# 'lat,lng' as two plain decimal numbers with spaces around them at most.
LOCATION = r"\A *-?[0-9]+([.][0-9]+)? *, *-?[0-9]+([.][0-9]+)? *\z"


def in_range(latitude: Column, longitude: Column) -> Column:
    return F.coalesce((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180), F.lit(False))


def known_position(latitude: Column, longitude: Column) -> Column:
    """Both coordinates are there, in range and not 0, which stands for missing."""
    return in_range(latitude, longitude) & (latitude != 0) & (longitude != 0)


def parse_location(location: Column) -> Column:
    """Struct (latitude, longitude) of a 'lat,lng' text; NULL if it is anything
    else, out of range or 0,0."""
    parts = F.split(F.when(location.rlike(LOCATION), location), ",")
    lat, lng = (F.trim(F.get(parts, F.lit(i))).try_cast("double") for i in (0, 1))
    return F.when(in_range(lat, lng) & ((lat != 0) | (lng != 0)), F.struct(lat.alias("latitude"), lng.alias("longitude")))


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance of two positions in degrees (haversine)."""
    lat_a, lng_a, lat_b, lng_b = (F.radians(c.cast("double")) for c in (lat_a, lng_a, lat_b, lng_b))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lng_b - lng_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(half > 1, F.lit(1.0)).otherwise(half)))


def on_sphere(latitude: Column, longitude: Column) -> list[Column]:
    """The position as x, y and z in kilometres from the earth's centre.  A
    straight line there is never longer than the way over the ground."""
    lat, lng = F.radians(latitude.cast("double")), F.radians(longitude.cast("double"))
    return [F.cos(lat) * F.cos(lng) * EARTH_KM, F.cos(lat) * F.sin(lng) * EARTH_KM, F.sin(lat) * EARTH_KM]
