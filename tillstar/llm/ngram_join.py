"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

All n-grams have one global order, rare ones first. The documents that can be similar
share one of the first n-grams of their sets in it. The order is cut into fragments; for
each pair, every fragment counts its part of the overlap on its own, and the sum decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from tillstar.llm.columns import list_array, ragged, text_slices, with_text_results
from tillstar.llm.linking import components, connect, sift, stored
from tillstar.llm.shingles import shingle_sets

# Fragments of the global order: rare n-grams by ranges of their hash, frequent ones by rank.
RARE_FRAGMENTS, FREQUENT_FRAGMENTS = 12, 4

# Hash ranges whose numbers of n-grams are kept per set; they bound the overlap of two sets.
RANGES = 64

# Frequent n-grams are those that some COUNTED_TOGETHER n-grams in a row hold LOCAL_COUNT
# times. At most MAX_FREQUENT of them are ranked. All others keep their place by hash: any
# order gives the same links, only with more or fewer comparisons.
COUNTED_TOGETHER, LOCAL_COUNT, MAX_FREQUENT = 4_000_000, 3, 1_000_000


def rank_frequent(docs: DataFrame, words: int) -> dict[str, np.ndarray]:
    """Frequent n-grams in ascending order of their hash, with ranks from 1 by ascending count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            grams, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= LOCAL_COUNT
            return pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(counts[often])],
                                              names=["gram", "n"])

        for batch in batches:
            for part in text_slices(batch, batch.column(0)):
                held.append(shingle_sets(part.column(0), words)[0])
                if sum(map(len, held)) >= COUNTED_TOGETHER:
                    yield close()
                    held = []
        if held:
            yield close()

    counted = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "gram").limit(MAX_FREQUENT).toPandas()
    grams = top["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return {"grams": grams[order], "ranks": len(grams) - order}


def ranks_of(grams: np.ndarray, frequent: dict[str, np.ndarray]) -> np.ndarray:
    """The rank of each n-gram in the frequent ones, else 0."""
    if not len(frequent["grams"]):
        return np.zeros(len(grams), np.int64)
    at = np.minimum(np.searchsorted(frequent["grams"], grams), len(frequent["grams"]) - 1)
    return np.where(frequent["grams"][at] == grams, frequent["ranks"][at], 0)


def describe_sets(docs: DataFrame, frequent, words: int, percent: int) -> DataFrame:
    """doc_id, size and signature of each set, its first n-grams in the global order, and how
    many n-grams it has in each hash range.

    Two sets can only reach the similarity if they share one of these first n-grams.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        grams, sizes = shingle_sets(texts, words)
        ends = np.cumsum(sizes)
        text = np.repeat(np.arange(len(sizes)), sizes)
        ordered = grams[np.lexsort((grams, ranks_of(grams, frequent.value), text))]
        first = np.where(sizes > 0, sizes + (-percent * sizes // 100) + 1, 0)
        signatures = [xxhash.xxh3_128_hexdigest(grams[b - n:b]) if n else None for n, b in zip(sizes.tolist(), ends.tolist())]
        ranges = text * RANGES + (grams >> np.uint64(58)).astype(np.int64)
        return [pa.array(sizes), pa.array(signatures, pa.string()),
                list_array(pa.array(ordered[ragged(ends - sizes, first)].view(np.int64)), first),
                list_array(pa.array(np.bincount(ranges, minlength=RANGES * len(sizes)).astype(np.int32)),
                           np.full(len(sizes), RANGES))]

    fields = [StructField("size", LongType()), StructField("signature", StringType()),
              StructField("first", ArrayType(LongType())), StructField("ranges", ArrayType(IntegerType()))]
    return with_text_results(docs.select("doc_id", "text"), fields, compute).select(
        "row.doc_id", "size", "signature", "first", "ranges")


def cut_sets(docs: DataFrame, frequent, words: int) -> DataFrame:
    """node, fragment and grams: the parts of each document's set by fragment of the global order."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, batch.column(1)):
                grams, sizes = shingle_sets(part.column(1), words)
                ranks = ranks_of(grams, frequent.value)
                by_hash = (grams >> np.uint64(32)).astype(np.int64) * RARE_FRAGMENTS >> 32
                by_rank = RARE_FRAGMENTS + (ranks - 1) * FREQUENT_FRAGMENTS // max(1, len(frequent.value["grams"]))
                fragment = np.where(ranks > 0, by_rank, by_hash)
                place = np.repeat(np.arange(len(sizes)), sizes) * (RARE_FRAGMENTS + FREQUENT_FRAGMENTS) + fragment
                order = np.argsort(place, kind="stable")
                found, counts = np.unique(place, return_counts=True)
                node = part.column(0).take(pa.array(found // (RARE_FRAGMENTS + FREQUENT_FRAGMENTS)))
                yield pa.RecordBatch.from_arrays(
                    [node, pa.array(found % (RARE_FRAGMENTS + FREQUENT_FRAGMENTS)),
                     list_array(pa.array(grams[order].view(np.int64)), counts)], names=["node", "fragment", "grams"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"node {key}, fragment long, grams array<long>")


def nodes_of(pairs: DataFrame) -> DataFrame:
    return pairs.select("a").union(pairs.select("b"))


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are connected by links of similar word sets.

    Two documents link if the distinct n-grams of so many words that they share are at
    least percent % of all that either has. A text with fewer words is one n-gram. Returns
    per row of docs: doc_id, n_shingles and component_id, the smallest doc_id that links
    reach. A text without words, or null, links with nothing. A row without doc_id has no
    component; rows that share a doc_id belong together.
    """
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(rank_frequent(docs, words))
    sets = stored(describe_sets(docs, frequent, words, percent), "shingle-sets")

    # Equal sets are linked at once; one document stands for them.
    equal = sets.where("signature is not null and doc_id is not null").groupBy("signature").agg(
        F.min("doc_id").alias("node"))
    equal = stored(equal, "equal-sets")
    single = sets.join(equal.withColumnRenamed("node", "doc_id"), ["signature", "doc_id"], "left_semi")
    single = stored(single.dropDuplicates(["doc_id"]).select("doc_id", "size", "first", "ranges"), "distinct-sets")
    postings = single.selectExpr("doc_id as node", "cast(size as int) as size", "posexplode(first) as (place, key)")
    enough = f"100 * common >= {percent} * (size_a + size_b - common)"

    def verify(pairs: DataFrame) -> DataFrame:
        ranges = sift(single.select("doc_id", "ranges"), "doc_id", nodes_of(pairs := stored(pairs, "pairs")))
        bounded = (pairs.join(ranges.toDF("a", "ranges_a"), "a").join(ranges.toDF("b", "ranges_b"), "b")
                   .withColumn("common", F.expr("aggregate(zip_with(ranges_a, ranges_b, (x, y) -> least(x, y)), 0, "
                                                "(n, x) -> n + x)")))
        pairs = stored(bounded.where(enough).select("a", "b", "size_a", "size_b"), "likely-pairs")
        parts = stored(cut_sets(sift(docs.select("doc_id", "text"), "doc_id", nodes_of(pairs)), frequent, words),
                       "fragments")
        a = parts.selectExpr("node as a", "fragment", "grams as grams_a")
        b = parts.selectExpr("node as b", "fragment", "grams as grams_b")
        partial = pairs.join(a, "a").join(b, ["b", "fragment"]).withColumn(
            "common", F.size(F.array_intersect("grams_a", "grams_b")))
        overlaps = partial.groupBy("a", "b", "size_a", "size_b").agg(F.sum("common").alias("common"))
        return overlaps.where(enough).select("a", "b")

    # Sizes must be close, and what follows the shared n-gram in both sets must be enough.
    fits = (f"100 * least(a.size, b.size) >= {percent} * greatest(a.size, b.size) and "
            f"least(a.size - a.place, b.size - b.place) * {100 + percent} >= {percent} * (a.size + b.size)")
    found = components(connect(postings, fits, verify))
    groups = stored(equal.join(found, "node", "left").select("signature", F.coalesce("component", "node").alias("group")),
                    "similar-groups")
    return sets.join(groups, "signature", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("group", "doc_id").alias("component_id"))
