"""Vehicles that come close to each other in space and time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewise.functions import tiles as tf
from tilewise.operators.reports import distinct_reports
from tilewise.operators.vehicles import EARTH_RADIUS_M

REACH = 4  # sides of a cell, in greatest distances and time differences between a pair
CELL_NUMBERS = 1 << 15  # in each of four directions, so that a cell's number fits in a long


def one_spelling(vehicle_id: Column) -> Column:
    """An id without spaces and dashes, a-z in upper case."""
    return F.translate(vehicle_id, "abcdefghijklmnopqrstuvwxyz -", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def vehicle_encounters(reports: DataFrame, metres: float = 50.0, seconds: float = 10.0) -> DataFrame:
    """Pairs of vehicles with reports at most ``metres`` and ``seconds`` apart.

    Returns vehicle_a < vehicle_b, contacts (pairs of reports), first_at, last_at
    and closest_m. Spellings of one id count as one vehicle.

    Points are placed in space rather than on the map, so neither the antimeridian nor the
    poles need care. Space and time are cut into cells, and every report is
    entered in the cells that the halfway point to a partner could lie in: usually
    one or two. A pair counts in the one cell that holds its halfway point. Within a cell
    each vehicle is one row of the join, so a parked vehicle that reports all the
    time is never compared with itself, and crowded cells are split by adaptive execution.
    """
    finite = lambda c: F.abs(c) < F.lit(math.inf)  # neither null nor NaN nor infinite
    used = reports.select("report_id", "id", "latitude", "longitude", "arrival_time").where(F.col("id").isNotNull() & finite("latitude") & finite("longitude"))
    sides = [REACH * metres] * 3 + [REACH * seconds]

    def place(of: str = "") -> list[Column]:
        lat, lon, radius = F.radians(f"{of}latitude"), F.radians(f"{of}longitude"), F.lit(EARTH_RADIUS_M)
        return [radius * F.cos(lat) * F.cos(lon), radius * F.cos(lat) * F.sin(lon), radius * F.sin(lat), F.unix_micros(f"{of}arrival_time") / 1e6]

    def cell(numbers: list[Column]) -> Column:
        """One number for a cell. Far cells may share it, but never two that one report is entered in."""
        return sum((F.pmod(n, F.lit(CELL_NUMBERS)) * F.lit(CELL_NUMBERS**i) for i, n in enumerate(numbers)), F.lit(0).cast("long"))

    cells = distinct_reports(used).select(one_spelling(F.col("id")).alias("vehicle"), "latitude", "longitude", "arrival_time", *(v.alias(f"c{i}") for i, v in enumerate(place())))
    for i, side in enumerate(sides):
        margin = side / REACH / 2 + 1e-3
        cells = cells.withColumn(f"c{i}", F.explode(F.array_distinct(F.array(*(F.floor((F.col(f"c{i}") + d) / side) for d in (-margin, margin))))))
    cells = cells.select(cell([F.col(f"c{i}") for i in range(len(sides))]).alias("cell"), "vehicle", "latitude", "longitude", "arrival_time")
    seen = cells.groupBy("cell", "vehicle").agg(F.collect_list(F.struct("latitude", "longitude", "arrival_time")).alias("seen"))
    pairs = seen.withColumnsRenamed({"vehicle": "vehicle_a", "seen": "a"}).join(seen.withColumnsRenamed({"vehicle": "vehicle_b", "seen": "b"}), "cell").where("vehicle_a < vehicle_b")
    pairs = pairs.withColumn("a", F.explode("a")).withColumn("b", F.explode("b"))
    apart = F.abs(F.unix_micros("a.arrival_time") - F.unix_micros("b.arrival_time"))
    near = pairs.where(apart <= round(seconds * 1e6))
    near = near.withColumn("m", tf.haversine_m("a.latitude", "a.longitude", "b.latitude", "b.longitude", EARTH_RADIUS_M)).where(F.col("m") <= metres)
    halfway = [F.floor((a + b) / 2 / side) for a, b, side in zip(place("a."), place("b."), sides)]
    near = near.where(cell(halfway) == F.col("cell"))
    return near.groupBy("vehicle_a", "vehicle_b").agg(
        F.count("*").alias("contacts"), F.min(F.least("a.arrival_time", "b.arrival_time")).alias("first_at"),
        F.max(F.greatest("a.arrival_time", "b.arrival_time")).alias("last_at"), F.min("m").alias("closest_m"))
