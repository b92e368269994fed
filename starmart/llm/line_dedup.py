"""Removal of lines that many sites repeat, by how many distinct sites show them.

Every line hash gets a HyperLogLog sketch of the sites it stands on; sketches
merge by aggregation. Lines whose estimate lies within the sketch's error of
the threshold are decided by an exact distinct count. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.pins import pin


def _lines() -> Column:
    return F.split("text", "\n")


def widespread_lines(lines: DataFrame, sketch_bits: int = 12) -> DataFrame:
    """Hashes of the lines (``line``, ``site``, ``place``, ``least``) on at least ``least`` sites.

    ``first`` is the smallest ``place`` of each.
    """
    # A line seen fewer times than that, or on one site only, cannot qualify.
    often = (lines.groupBy("line").agg(F.count("*").alias("n"), F.min("place").alias("first"),
                                       F.min("least").alias("least"), (F.min("site") != F.max("site")).alias("several"))
             .where((F.col("n") >= F.col("least")) & (F.col("several") | (F.col("least") <= 1)))
             .select("line", "first", "least"))
    often = pin(often, "lines")
    sketched = (lines.drop("least").join(often, "line").groupBy("line")
                .agg(F.hll_sketch_agg("site", sketch_bits).alias("sites"), F.min("first").alias("first"),
                     F.min("least").alias("least"))
                .select("line", "first", "least", F.hll_sketch_estimate("sites").alias("sites")))
    sketched = pin(sketched, "lines")
    error = 3 * 1.04 / 2 ** (sketch_bits / 2) * F.col("least") + 1
    close = sketched.where(F.abs(F.col("sites") - F.col("least")) <= error)
    exact = (lines.join(close.select("line", "first"), "line").groupBy("line")
             .agg(F.countDistinct("site").alias("sites"), F.min("first").alias("first"),
                  F.min("least").alias("least"))
             .where(F.col("sites") >= F.col("least")))
    return sketched.where(F.col("sites") - F.col("least") > error).select("line", "first").unionByName(
        exact.select("line", "first"))


def remove_repeated_lines(documents: DataFrame, site_col: str = "source", min_sites: int = 3,
                          min_chars: int = 20, short_min_sites: int = 10) -> DataFrame:
    """Drop lines found on at least ``min_sites`` sites, keeping each one's first place.

    Lines under ``min_chars`` characters may be ordinary short sentences, so
    they must stand on ``short_min_sites`` sites. Empty lines always stay.

    Returns ``documents`` with the remaining lines in ``text`` and with
    ``lines_removed`` (which replaces a column of that name). The first place
    is the smallest ``doc_id``, then the first line there, so no content
    vanishes from the corpus. Lines are compared without surrounding spaces.
    Null texts stay null; a null site is not a site; rows with a null id never hold the first place
    unless all do. Equal rows are treated alike.
    """
    docs = documents.withColumn("_body", F.xxhash64("text"))
    flat = (docs.select("doc_id", "_body", F.col(site_col).cast("string").alias("site"),
                        F.posexplode(_lines()).alias("at", "content"))
            .withColumn("content", F.trim("content"))
            .select("doc_id", "_body", "site", "at",
                    F.when(F.col("content").rlike(r"\S"), F.xxhash64("content")).alias("line"),
                    F.when(F.length("content") >= min_chars, min_sites).otherwise(short_min_sites).alias("least")))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col("_body"), F.col("at"))
    lines = flat.where("line is not null").select("line", "site", place.alias("place"), "least")
    spread = pin(widespread_lines(lines), "lines")
    gone = (flat.where("line is not null").withColumn("place", place).join(spread, "line")
            .where("place <> first").groupBy("doc_id", "_body").agg(F.collect_set("at").alias("_gone")))
    gone = gone.select(F.col("doc_id").alias("_id"), F.col("_body").alias("_b"), "_gone")
    joined = docs.join(gone, docs["doc_id"].eqNullSafe(gone["_id"]) & (docs["_body"] == gone["_b"]), "left")
    # Numbered lines less the numbers gone: array_except hashes, so long texts stay linear.
    left = F.array_except(F.sequence(F.lit(0), F.size("_parts") - 1), "_gone")
    kept = F.array_join(F.transform(left, lambda i: F.get("_parts", i)), "\n")
    return (joined.withColumn("_parts", F.when(F.col("_gone").isNotNull(), _lines()))
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept))
            .withColumn("lines_removed", F.coalesce(F.size("_gone"), F.lit(0)))
            .select(*[c for c in documents.columns if c != "lines_removed"], "lines_removed"))
