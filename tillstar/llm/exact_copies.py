"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is a polynomial in its bytes modulo two primes. Chunks are hashed
on their own, all chunks of many texts at once, and combine by shifting the later chunk
by the length of what comes before, so a huge text needs no more memory than a short
one. Texts with equal fingerprints are then compared chunk by chunk.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from tillstar.llm.columns import list_array, text_bytes, with_text_results
from tillstar.session import new_work_dir

# Two primes below 2**44: a byte times a power, summed over a chunk, stays below 2**64.
PRIMES = (17592186044399, 17592186044299)
BASE = 1_000_003
HASHED_CHUNK = 4096

# Bytes of text that are compared at a time.
COMPARED_CHUNK = 1 << 18

WHITE = np.isin(np.arange(256), [32, *range(9, 14)])


def one_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with each run of ASCII white space replaced by one space."""
    white = WHITE[data]
    starts = np.zeros(len(data) + 1, bool)
    starts[offsets] = True
    again = np.zeros(len(data), bool)
    again[1:] = white[1:] & white[:-1] & ~starts[1:-1]
    upto = np.concatenate([[0], np.cumsum(~again)])
    return np.where(white, np.uint8(32), data)[~again], upto[offsets]


def combine(left: int, left_length: int, right: int, prime: int) -> int:
    """The fingerprint of two byte strings in a row, from those of each."""
    return (left + pow(BASE, left_length, prime) * right) % prime


def fingerprints(data: np.ndarray, offsets: np.ndarray, prime: int) -> list[int]:
    """The polynomial fingerprint of each text."""
    powers = [1]
    for _ in range(HASHED_CHUNK - 1):
        powers.append(powers[-1] * BASE % prime)
    chunks = -(-np.diff(offsets) // HASHED_CHUNK)
    first = np.cumsum(chunks) - chunks
    starts = np.repeat(offsets[:-1] - HASHED_CHUNK * first, chunks) + HASHED_CHUNK * np.arange(int(chunks.sum()))
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    weighted = data * np.array(powers, np.uint64)[place]
    hashed = (np.add.reduceat(weighted, starts) % np.uint64(prime)).tolist() if len(starts) else []
    found = []
    for start, count in zip(first.tolist(), chunks.tolist()):
        value = 0
        for k in reversed(range(start, start + count)):
            value = combine(hashed[k], HASHED_CHUNK, value, prime)
        found.append(value)
    return found


def fingerprint_texts(docs: DataFrame, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """``row``, ``fingerprint`` (with the length), ``text_sha256`` and the normalised text in ``chunks``."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        data, offsets = one_space(*text_bytes(texts))
        marks = zip(np.diff(offsets).tolist(), *(fingerprints(data, offsets, p) for p in primes))
        ends, view = offsets.tolist(), memoryview(np.ascontiguousarray(data))
        whole = [view[a:b] for a, b in zip(ends, ends[1:])]
        chunks = [[bytes(t[k:k + COMPARED_CHUNK]) for k in range(0, len(t), COMPARED_CHUNK)] for t in whole]
        return [pa.array(["-".join(map(str, m)) for m in marks], pa.string()),
                pa.array([hashlib.sha256(t).hexdigest() for t in whole], pa.string()),
                list_array(pa.array([c for each in chunks for c in each], pa.binary()),
                           np.array([len(each) for each in chunks], np.int64))]

    fields = [StructField("fingerprint", StringType()), StructField("text_sha256", StringType()),
              StructField("chunks", ArrayType(BinaryType()))]
    return with_text_results(docs, fields, compute)


def differing(marked: DataFrame) -> DataFrame:
    """Fingerprints that texts with different chunks share.

    A group's smallest and largest chunk at each place are equal only if all are. Both
    are found before the shuffle, so a large group sends one row per task and chunk.
    """
    chunks = marked.select("fingerprint", F.posexplode("chunks").alias("place", "chunk"))
    ends = chunks.groupBy("fingerprint", "place").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    return ends.where("low <> high").select("fingerprint").distinct()


def find_copies(docs: DataFrame, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Group the documents whose texts are equal up to the kind and number of white space.

    Returns per row of docs: doc_id, keep_id (the smallest doc_id of its group),
    group_size, kept (whether it is that document) and text_sha256 of the normalised text.
    A null text counts as empty. Rows that repeat a doc_id and its text are kept or dropped
    together. A row without doc_id counts in group_size but is kept only where no row of
    its group has one.
    """
    spark = docs.sparkSession
    marked = fingerprint_texts(docs.select("doc_id", "text"), primes)
    folder = new_work_dir(spark, "fingerprints")
    marked.select("row.doc_id", "fingerprint", "text_sha256").write.parquet(folder)
    sheet = spark.read.parquet(folder)
    clashes = differing(marked).withColumn("clash", F.lit(True))
    clash_folder = new_work_dir(spark, "fingerprint-clashes")
    clashes.write.parquet(clash_folder)
    clashes = spark.read.parquet(clash_folder)
    sheet = sheet.join(clashes, "fingerprint", "left").withColumn(
        "same", F.when(F.col("clash"), F.concat_ws("-", "fingerprint", "text_sha256")).otherwise(F.col("fingerprint")))
    groups = sheet.groupBy("same").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return sheet.join(groups, "same").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
