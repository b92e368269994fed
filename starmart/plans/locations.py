"""The location dimension: one place per zip prefix, located as closely as the data allow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.text import blank_to_null, without_accents
from starmart.operators.geo import zip_locations
from starmart.operators.keys import with_dense_key
from starmart.sources.store import TableStore

# Prefix of the zip, city and state columns of each source.
SOURCES = {"buyers": "customer", "sellers": "seller", "geolocation": "geolocation"}


def _place_counts(table: DataFrame, prefix: str) -> DataFrame:
    """Distinct rows of ``table`` per zip prefix, state and city, as these are written here."""
    zip_prefix = F.col(f"{prefix}_zip_code_prefix")
    city = F.regexp_replace(without_accents(F.lower(f"{prefix}_city")), " +", " ")
    return (table.filter(zip_prefix.isNotNull()).distinct()
            .groupBy(zip_prefix.alias("zip_prefix"), blank_to_null(F.upper(F.trim(f"{prefix}_state"))).alias("state"),
                     blank_to_null(F.trim(city)).alias("city"))
            .agg(F.count(F.lit(1)).alias("n")))


def dim_location(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per zip prefix of buyers, sellers or geolocation, with state, city and coordinates.

    A prefix lies in the state that most of its rows name, and in the city that
    most of those rows name; ties go to the smallest in binary order. Prefixes
    without observed coordinates take the mean of their city's observed
    prefixes, else of their state's; ``located_by`` says which.
    """
    counts = reduce(DataFrame.unionByName, [_place_counts(tables[t], prefix) for t, prefix in SOURCES.items()])
    counts = counts.groupBy("zip_prefix", "state", "city").agg(F.sum("n").alias("n"))
    per_state = F.sum("n").over(Window.partitionBy("zip_prefix", "state"))
    best = F.min(F.struct(F.col("state").isNull().alias("no_state"), (-F.col("state_n")).alias("by_state"), "state",
                          F.col("city").isNull().alias("no_city"), (-F.col("n")).alias("by_city"), "city"))
    places = (counts.withColumn("state_n", per_state).groupBy("zip_prefix").agg(best.alias("b"))
              .select("zip_prefix", "b.state", F.when(~F.col("b.no_state"), F.col("b.city")).alias("city"))
              .join(zip_locations(tables["geolocation"]).drop("points"), "zip_prefix", "left"))
    seen = places.filter(F.col("lat").isNotNull())

    def means(name: str, *keys: str) -> DataFrame:
        return seen.groupBy(*keys).agg(F.avg("lat").alias(f"{name}_lat"), F.avg("lng").alias(f"{name}_lng"))

    located = places.join(means("city", "state", "city"), ["state", "city"], "left").join(
        means("state", "state"), "state", "left")
    source = (F.when(F.col("lat").isNotNull(), "zip").when(F.col("city_lat").isNotNull(), "city")
              .when(F.col("state_lat").isNotNull(), "state").otherwise("none"))
    rows = located.select("zip_prefix", "state", "city", F.coalesce("lat", "city_lat", "state_lat").alias("lat"),
                          F.coalesce("lng", "city_lng", "state_lng").alias("lng"), source.alias("located_by"))
    return with_dense_key(rows, ["zip_prefix"], "location_key").select(
        "location_key", "zip_prefix", "state", "city", "lat", "lng", "located_by")


def store_dim_location(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish :func:`dim_location` as a warehouse table and return it as stored."""
    store = TableStore(spark, root)
    store.publish({"dim_location": dim_location(tables)})
    return store.read("dim_location")
