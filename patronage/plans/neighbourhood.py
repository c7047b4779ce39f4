"""Prices of the same item in nearby stores."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.plans.prices import ITEM, LATEST_PRICE_PER_STORE_SQL, latest_price_per_store
from patronage.sources import tables

EARTH_KM = 6371.0
#: Edge of the first cells, and how much larger those of each further search are.
FIRST_CELL_KM, GROWTH = 2.0, 4.0


def store_positions(prices: DataFrame) -> DataFrame:
    """For each store the position that most of its observations have; of several the southernmost, then westernmost."""
    at = prices.where("latitud IS NOT NULL AND longitud IS NOT NULL AND NOT (latitud = 0 AND longitud = 0)")
    counts = at.groupBy("nombrecomercial", "latitud", "longitud").agg(F.count("*").alias("n"))
    best = F.max(F.struct("n", (-F.col("latitud")).alias("south"), (-F.col("longitud")).alias("west"))).alias("best")
    found = counts.groupBy("nombrecomercial").agg(best)
    return found.select("nombrecomercial", (-F.col("best.south")).alias("lat"), (-F.col("best.west")).alias("lon"))


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between two structs with ``lat`` and ``lon`` in degrees."""
    lat_a, lat_b = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    lon = F.radians(f"{a}.lon") - F.radians(f"{b}.lon")
    half = F.pow(F.sin((lat_a - lat_b) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(lon / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(cell_km: float, shift: Column | None = None) -> Column:
    """Cube of the given edge in which a store lies, counted from the centre of the earth."""
    lat, lon = F.radians("store.lat"), F.radians("store.lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    at = [F.floor(axis * (EARTH_KM / cell_km)) for axis in axes]
    if shift is not None:
        at = [a + F.floor(shift / 3**i) % 3 - 1 for i, a in enumerate(at)]
    return F.struct(*(a.alias(f"c{i}") for i, a in enumerate(at)))


def with_nearest(offers: DataFrame) -> DataFrame:
    """Add the ``nearest`` other store with the same ``item``, and ``distance_km``.

    ``offers`` has one row for each ``item`` and ``store``, a struct that starts
    with the store's ``name`` and has ``lat`` and ``lon``.  Offers look into the
    cells around their own, small ones first.  Those that find a store within a
    cell's edge are done; only the rest goes on with larger cells.  As there is
    no other offer near the rest, few of them ever look into the same cell, and
    no item's stores are all compared with each other.

    Offers are merged with each other and never broadcast: each search would
    leave another copy of them in the memory of Spark's driver.
    """
    several = offers.groupBy("item").agg(F.min("store.name").alias("a"), F.max("store.name").alias("b")).where("a <> b")
    offers = offers.join(several.select("item").hint("merge"), "item", "left_semi").checkpoint()
    found, left, cell_km = [], offers, FIRST_CELL_KM
    while not left.isEmpty():
        around = left.withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(26))))
        around = around.select("item", "store", _cell(cell_km, F.col("shift")).alias("cell"))
        others = offers.select("item", _cell(cell_km).alias("cell"), F.col("store").alias("other"))
        pairs = around.join(others.hint("merge"), ["item", "cell"]).where(F.col("store.name") != F.col("other.name"))
        nearest = F.min(F.struct(distance_km("store", "other").alias("distance_km"), F.col("other").alias("nearest"))).alias("best")
        best = pairs.groupBy("item", "store").agg(nearest)
        # what lies outside the cells is farther away than their edge, as the crow flies and so along the ground
        chord = 2 * EARTH_KM * F.sin(F.col("best.distance_km") / (2 * EARTH_KM))
        whole = cell_km >= 2 * EARTH_KM
        best = (best if whole else best.where(chord <= cell_km)).select("item", "store", "best.*").checkpoint()
        found.append(best)
        left = left.join(best.select("item", "store").hint("merge"), ["item", "store"], "left_anti").checkpoint()
        if whole:
            break
        cell_km *= GROWTH
    nothing = offers.limit(0).select("item", "store", F.lit(0.0).alias("distance_km"), F.col("store").alias("nearest"))
    for part in found:
        nothing = nothing.unionByName(part)
    return nothing


def nearest_store_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each item's latest price in a store and in the nearest other store that has it."""
    positions = store_positions(tables.prices(spark, root))
    latest = latest_price_per_store(spark, root).join(positions, "nombrecomercial")
    text = lambda c: F.struct(F.col(c).isNull().alias("missing"), F.coalesce(F.col(c), F.lit("")).alias("text")).alias(c)
    item = F.struct(*map(text, ITEM[1:])).alias("item")
    store = F.struct(F.col("nombrecomercial").alias("name"), "lat", "lon", "precio").alias("store")
    found = with_nearest(latest.select(item, store))
    return found.select(
        F.col("store.name").alias("nombrecomercial"),
        *(F.when(~F.col(f"item.{c}.missing"), F.col(f"item.{c}.text")).alias(c) for c in ITEM[1:]),
        F.col("store.precio").alias("precio"),
        F.col("nearest.name").alias("nearest_store"),
        F.col("nearest.precio").alias("nearest_price"),
        "distance_km",
    )


NEAREST_STORE_PRICES_SQL = f"""
WITH latest AS ({LATEST_PRICE_PER_STORE_SQL}), counts AS (
  SELECT nombrecomercial, latitud AS lat, longitud AS lon, count(*) AS n FROM product_prices
  WHERE latitud IS NOT NULL AND longitud IS NOT NULL AND NOT (latitud = 0 AND longitud = 0) GROUP BY ALL
), store AS (
  SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY nombrecomercial ORDER BY n DESC, lat, lon) = 1
), offer AS (
  SELECT l.*, radians(lat) AS lat, radians(lon) AS lon FROM latest l JOIN store USING (nombrecomercial)
)
SELECT a.nombrecomercial, a.producto, a.presentacion, a.marca, a.precio, b.nombrecomercial AS nearest_store,
       b.precio AS nearest_price,
       2 * {EARTH_KM} * asin(sqrt(pow(sin((a.lat - b.lat) / 2), 2)
         + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))) AS distance_km
FROM offer a JOIN offer b ON a.producto = b.producto AND a.presentacion IS NOT DISTINCT FROM b.presentacion
 AND a.marca IS NOT DISTINCT FROM b.marca AND a.nombrecomercial <> b.nombrecomercial
QUALIFY row_number() OVER (
  PARTITION BY a.nombrecomercial, a.producto, a.presentacion, a.marca ORDER BY distance_km, b.nombrecomercial) = 1
"""
