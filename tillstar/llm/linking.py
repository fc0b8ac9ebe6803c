"""Connect items that share a key and pass a check, without listing all pairs of a group.

First every item is compared only with one centre per key. A group of close copies is then
already connected, and only pairs that these links leave apart are compared as well. So no
link is lost, and a group costs about as many comparisons as it has items.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import new_work_dir


# Lets Spark delete a query's shuffle files as soon as the query has ended.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to a new shared folder and read back: it survives lost executors.

    The shuffle files behind it go at once. So a job of many steps never holds those of all steps.
    """
    spark, folder = frame.sparkSession, new_work_dir(frame.sparkSession, name)
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        frame.write.parquet(folder)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.parquet(folder)


# Bits of the map that sift() broadcasts: 8 MB, whatever the number of ids.
MAP_BITS = 1 << 26


def sift(frame: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows of frame whose column is among ids (one column), without shuffling most others.

    A bit map of hashed ids, of a fixed size, drops rows before the exact join. Rows that
    pass it by chance fall away in the join, so more ids only make it less of a help.
    """
    ids = ids.toDF("sifted").where("sifted is not null").distinct()
    place = F.pmod(F.xxhash64(F.col("sifted")), F.lit(MAP_BITS))
    bits = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    names = frame.columns
    at = frame.withColumn("sifted", F.col(column)).withColumn("bit", F.bitmap_bit_position(place)).withColumn(
        "bucket", F.bitmap_bucket_number(place))
    byte = "cast(conv(hex(substring(bits, cast(bit div 8 as int) + 1, 1)), 16, 10) as int)"
    likely = at.join(F.broadcast(bits), "bucket").where(f"shiftright({byte}, cast(bit % 8 as int)) & 1 = 1")
    return likely.join(ids, "sifted", "left_semi").select(*names)


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node connected with it) for links between a and b."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")),
                    "components")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("low"), F.max("component").alias("high")))
        seen = stored(labels.join(near, "node"), "component-step")
        if seen.where("low <> component or high <> component").isEmpty():
            return labels
        lower = F.least("component", "low").alias("component")
        hooked = (seen.select("node", lower).union(seen.select("component", lower))
                  .groupBy("node").agg(F.min("component").alias("component")))
        hooked = stored(hooked, "component-hooks")
        above = hooked.select(F.col("node").alias("component"), F.col("component").alias("top"))
        labels = stored(hooked.join(above, "component").select("node", F.col("top").alias("component")), "components")


def connect(postings: DataFrame, fits: str, verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that connect all items which share a key and pass the check.

    postings has key, node, place and size. fits is an SQL condition on two postings a and
    b that no link fails. verify gets distinct pairs (a, b, size_a, size_b) and returns the
    true links among them. The result has a and b; links that others already imply may be
    missing.
    """
    def pairs(joined: DataFrame) -> DataFrame:
        swap = "a.node > b.node"
        return joined.where(fits).selectExpr(
            "least(a.node, b.node) as a", "greatest(a.node, b.node) as b",
            f"if({swap}, b.size, a.size) as size_a", f"if({swap}, a.size, b.size) as size_b").distinct()

    keys = stored(postings.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
    shared = stored(sift(postings, "key", keys), "shared-postings")
    centres = stored(shared.groupBy("key").agg(F.min(F.struct("place", "node", "size")).alias("c"))
                     .selectExpr("key", "c.place", "c.node", "c.size"), "centres")
    first = stored(verify(pairs(shared.alias("a").join(centres.alias("b"), "key").where("a.node <> b.node"))), "links")

    # Items with a common label are connected already.
    labels = components(first).withColumnRenamed("component", "label")
    labelled = stored(shared.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")), "labelled")
    mixed = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    labelled = stored(sift(labelled, "key", mixed.select("key")), "apart")
    rest = verify(pairs(labelled.alias("a").join(labelled.alias("b"), "key")
                        .where("a.node < b.node and a.label <> b.label")))
    return first.union(rest)
