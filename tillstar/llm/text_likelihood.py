"""How likely texts are under models learned from the corpus: bytes in context, and single words.

What is counted grows with the corpus, so only the most frequent entries are sent to all
tasks. Each text's other entries are looked up by a join, and both parts of its score add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tillstar.llm.columns import list_array, text_bytes, text_slices, with_text_results
from tillstar.llm.context_tree import CUT, DEPTH, TreeTop, byte_strings, part_totals
from tillstar.llm.linking import stored

# Entries of each kind that are sent to all tasks, at most: 8 MB a kind.
MOST_SENT = 500_000

# Different entries of each kind that a task counts together.
COUNTED_TOGETHER = 4_000_000

# What is counted: bytes with their context, and words.
STRINGS, WORDS = 0, 1

# Counts once per text. No word is a line break.
END = xxhash.xxh3_64_intdigest(b"\n")

# A-Z in lower case, all other bytes as they are.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def strings_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    return byte_strings(LOWER[data], offsets)


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit digest of every word and of each text's end, and how many each text has."""
    split = [(*(t or b"").lower().split(), b"\n") for t in texts.cast(pa.binary()).to_pylist()]
    counts = np.array([len(w) for w in split], np.int64)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(split)), np.uint64, int(counts.sum())), counts


def tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in ascending order, and the sum of the counts of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


class Tally:
    """Counts of keys from many slices, of a bounded number of different keys."""

    def __init__(self):
        self.keys, self.counts, self.held = [], [], 0

    def add(self, keys: np.ndarray, learned: bool) -> bool:
        """Count the keys (or only note them); returns whether it is time to hand them on."""
        found, counts = np.unique(keys, return_counts=True)
        self.keys.append(found)
        self.counts.append(counts * learned)
        self.held += len(found)
        if self.held > COUNTED_TOGETHER:
            merged = tally(np.concatenate(self.keys), np.concatenate(self.counts))
            self.keys, self.counts, self.held = [merged[0]], [merged[1]], len(merged[0])
        return self.held > COUNTED_TOGETHER // 2

    def close(self, kind: int) -> pa.RecordBatch:
        keys, counts = tally(np.concatenate([np.zeros(0, np.uint64), *self.keys]),
                             np.concatenate([np.zeros(0, np.int64), *self.counts]))
        self.__init__()
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)),
                                           pa.array(counts)], names=["kind", "key", "n"])


def count_entries(docs: DataFrame, learned: str) -> DataFrame:
    """kind, key and n: how often the learned texts have each entry. Byte strings that only other texts have count 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings, words = Tally(), Tally()
        for batch in batches:
            for part in text_slices(batch, batch.column(0)):
                mask = part.column(1)
                for learn in (True, False):
                    texts = part.column(0).filter(mask if learn else pa.array(~np.array(mask, bool)))
                    if len(texts) and strings.add(strings_of(texts)[0], learn):
                        yield strings.close(STRINGS)
                    if len(texts) and learn and words.add(words_of(texts)[0], learn):
                        yield words.close(WORDS)
        yield strings.close(STRINGS)
        yield words.close(WORDS)

    counted = docs.selectExpr("text", f"coalesce({learned}, false) as learned").mapInArrow(count, "kind int, key long, n long")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def in_parts(strings: DataFrame, compute, schema: str) -> DataFrame:
    """Apply a function to the ascending byte strings, and their counts, of one or more whole parts of the tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys, counts = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1] >> np.uint64(shift) << np.uint64(shift)))
            if cut:  # what is before belongs to parts that have ended
                held.append((keys[:cut], counts[:cut]))
                yield compute(*map(np.concatenate, zip(*held)))
                held = []
            elif held and held[-1][0][-1] >> np.uint64(shift) != keys[0] >> np.uint64(shift):
                yield compute(*map(np.concatenate, zip(*held)))
                held = []
            held.append((keys[cut:], counts[cut:]))
        if held:
            yield compute(*map(np.concatenate, zip(*held)))

    shift = 8 * (DEPTH + 1 - CUT)
    return (strings.select("key", "n").repartition(F.shiftright("key", shift)).sortWithinPartitions("key")
            .mapInArrow(run, schema))


def byte_chances(strings: DataFrame) -> DataFrame:
    """key, value (the log10 probability of the last byte after the others) and n of each byte string."""
    def total(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v) for v in part_totals(keys, counts)], names=["key", "zeros", "ones", "deeper"])

    def value(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(top.value.log_chances(keys, counts)),
                                           pa.array(counts)], names=["key", "value", "n"])

    # A last byte and the leading bits of the next one: 65,280 rows at most.
    totals = in_parts(strings, total, "key long, zeros double, ones double, deeper double").groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("zeros", "ones", "deeper"))).toPandas()
    top = strings.sparkSession.sparkContext.broadcast(TreeTop(*(totals[name].to_numpy() for name in totals)))
    return in_parts(strings, value, "key long, value double, n long")


def most_frequent(entries: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of entries counted often enough that they are not more than most; keys ascend."""
    size = "cast(8 * log2(n + 1) as int)"
    total, least = 0, None
    for row in entries.groupBy(F.expr(size).alias("size")).count().orderBy(F.desc("size")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["size"]
    sent = entries.where(F.lit(False) if least is None else F.expr(f"{size} >= {least}")).select("key", "value").toArrow()
    keys = sent["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], sent["value"].to_numpy()[order]


def look_up(keys: np.ndarray, counts: np.ndarray, sent: tuple[np.ndarray, np.ndarray]):
    """Each text's keys with their number and value, nan where it wasn't sent: text, key, number, value."""
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((text, keys)) if len(counts) > 1 else np.argsort(keys)
    keys, text = keys[order], text[order]
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])])[:len(keys)])
    number, keys, text = np.diff(first, append=len(keys)), keys[first], text[first]
    if not len(sent[0]):
        return text, keys, number, np.full(len(keys), np.nan)
    at = np.minimum(np.searchsorted(sent[0], keys), len(sent[0]) - 1)
    return text, keys, number, np.where(sent[0][at] == keys, sent[1][at], np.nan)


def score_texts(docs: DataFrame, learned: str, most_sent: int = MOST_SENT) -> DataFrame:
    """Score every text by a context-tree model and by its single words, both learned from the
    documents that the SQL condition ``learned`` selects.

    A-Z count as lower case. Words are what ASCII white space separates; each text has one
    end more, counted as a word. Returns ``row`` (the columns of docs), n_tokens, n_known
    (words that learned texts have too), train_tokens, base_score (the log10 probability of the
    words by their counts, plus one each), score (that of all bytes and the end by the context
    tree) and bits_per_byte. A null text counts as empty. Without learned texts, all bits are
    even chances. Rows that repeat are scored each.
    """
    spark = docs.sparkSession
    counts = stored(count_entries(docs, learned), "entry-counts")
    strings = stored(byte_chances(counts.where(F.col("kind") == STRINGS)), "byte-chances")
    words = counts.where(F.col("kind") == WORDS).selectExpr("key", "cast(n as double) as value", "n")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    space = total[0] + total[1] + 1
    sent = spark.sparkContext.broadcast([most_frequent(strings, most_sent), most_frequent(words, most_sent)])

    def compute(texts: pa.Array) -> list[pa.Array]:
        columns, rest = [], []
        for kind, entries in ((STRINGS, strings_of(texts)), (WORDS, words_of(texts))):
            text, keys, number, value = look_up(*entries, sent.value[kind])
            lost = np.isnan(value)
            values = [value] if kind == STRINGS else [np.log10((value + 1) / space), (value > 0).astype(float)]
            columns += [pa.array(np.bincount(text[~lost], (number * v)[~lost], len(texts)).astype(float)) for v in values]
            order = np.argsort(text[lost], kind="stable")
            pairs = pa.StructArray.from_arrays([pa.array(keys[lost][order].view(np.int64)), pa.array(number[lost][order])],
                                               names=["key", "number"])
            rest.append(list_array(pairs, np.bincount(text[lost], minlength=len(texts))))
            sizes = pa.array(entries[1])
            columns.append(sizes)
        return columns + rest

    entry = ArrayType(StructType([StructField("key", LongType()), StructField("number", LongType())]))
    fields = [StructField("score", DoubleType()), StructField("n_bytes", LongType()), StructField("base_score", DoubleType()),
              StructField("n_known", DoubleType()), StructField("n_tokens", LongType()),
              StructField("other_strings", entry), StructField("other_words", entry)]
    scored = stored(with_text_results(docs, fields, compute).withColumn("place", F.monotonically_increasing_id()), "scored-texts")

    def others(column: str, entries: DataFrame, *sums: str) -> DataFrame:
        rows = scored.select("place", F.inline(column)).join(entries.select("key", "value"), "key", "left")
        return rows.groupBy("place").agg(*(F.expr(f"sum(number * {value}) as {name}") for value, name in
                                           (s.split(" as ") for s in sums)))

    by_string = others("other_strings", strings, "value as more_score")
    by_word = others("other_words", words, f"log10((coalesce(value, 0) + 1) / {space}) as more_base",
                     "if(value > 0, 1, 0) as more_known")
    whole = scored.join(by_string, "place", "left").join(by_word, "place", "left")
    score = "score + coalesce(more_score, 0)"
    return whole.selectExpr("row", "n_tokens", "cast(n_known + coalesce(more_known, 0) as long) as n_known",
                            f"cast({total[0]} as long) as train_tokens", "base_score + coalesce(more_base, 0) as base_score",
                            f"{score} as score", f"-({score}) * log2(10) / n_bytes as bits_per_byte")
