"""Find and remove benchmark passages in documents.

Each slice of documents is a shard with an FM-index of its own, in which all benchmark
phrases are searched at once. Only words of the benchmark are indexed: any other word
ends every phrase, and so do stretches too short for the shortest one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import ragged, text_slices
from tillstar.llm.word_index import WordIndex

PHRASE_WORDS = 10

# Words of benchmark text that are shipped to the executors and searched at a time.
BLOCK_WORDS = 2_000_000

# Text in one shard; every shard is searched for all phrases, so it shouldn't be small.
SHARD_BYTES = 8 << 20

# Bytes in lower case (A-Z only) with everything that is no part of a word made a space.
TO_WORDS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def phrase_blocks(benchmark: DataFrame, phrase_words: int, block_words: int) -> Iterator[dict]:
    """The benchmark's phrases in blocks of bounded size, as numbers of the words in the block."""
    items, held = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = (text or "").encode().translate(TO_WORDS).split()
        if words:
            items.append((item_id or "", words))
            held += len(words)
        if held >= block_words:
            yield phrase_block(items, phrase_words)
            items, held = [], 0
    if items:
        yield phrase_block(items, phrase_words)


def phrase_block(items: list[tuple[str, list[bytes]]], phrase_words: int) -> dict:
    number: dict[bytes, int] = {}
    holders: dict[tuple[int, ...], set[int]] = {}
    names = sorted({name for name, _ in items})
    place = {name: k for k, name in enumerate(names)}
    for name, words in items:
        coded = [number.setdefault(w, len(number) + 1) for w in words]
        for k in range(max(1, len(coded) - phrase_words + 1)):
            holders.setdefault(tuple(coded[k:k + phrase_words]), set()).add(place[name])
    lengths = np.array([len(p) for p in holders])
    phrases = np.zeros((len(holders), phrase_words), np.int32)
    phrases[np.arange(phrase_words) < lengths[:, None]] = list(chain.from_iterable(holders))
    return {"number": number, "phrases": phrases, "lengths": lengths, "names": names,
            "n_items": np.array([len(x) for x in holders.values()]),
            "items": np.fromiter(chain.from_iterable(holders.values()), np.int64)}


def search_shard(words: list[list[bytes]], block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Which words of the documents, all in a row, a phrase covers; and pairs of document and item."""
    number, lengths = block["number"], block["lengths"]
    ends = np.cumsum([len(w) for w in words])
    coded = np.fromiter(map(number.get, chain.from_iterable(words), repeat(0)), np.int32, int(ends[-1]))
    covered, nothing = np.zeros(len(coded) + 1, np.int64), np.zeros((0, 2), np.int64)
    inside = coded > 0
    opens = np.zeros(len(coded) + 1, bool)
    opens[0] = opens[ends] = True
    starts = np.flatnonzero(inside & (opens[:-1] | ~np.concatenate([[False], inside[:-1]])))
    stops = np.flatnonzero(inside & (opens[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    long = stops - starts >= lengths.min()
    starts, runs = starts[long], (stops - starts)[long]
    if not len(starts):
        return covered[:-1] > 0, nothing
    places = ragged(starts, runs + 1)
    shard = coded[np.minimum(places, len(coded) - 1)]
    shard[np.cumsum(runs + 1) - 1] = 0
    index = WordIndex(shard, len(number))
    low, high = index.search(block["phrases"], lengths)
    at = places[index.locate(low, high)]
    phrase = np.repeat(np.arange(len(lengths)), high - low)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + lengths[phrase], -1)
    pairs = np.unique(np.stack([np.searchsorted(ends, at, "right"), phrase], 1), axis=0)
    counts = block["n_items"][pairs[:, 1]]
    first = np.cumsum(block["n_items"]) - block["n_items"]
    items = block["items"][ragged(first[pairs[:, 1]], counts)]
    found = np.unique(np.stack([np.repeat(pairs[:, 0], counts), items], 1), axis=0)
    return np.cumsum(covered[:-1]) > 0, found


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def covered_spans(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Character ranges of the stretches of covered words."""
    at = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).tolist()
    return [(at[a][0], at[b - 1][1]) for a, b in zip(edges[::2], edges[1::2])]


def find_passages(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Find where documents repeat phrase_words words in a row of a benchmark item.

    Words are letters and digits in any case, and every character beyond ASCII. An item
    with fewer words is one phrase; an item without words is never found. Returns ``row``
    (the columns of docs), ``n_words``, ``n_hit`` (words in a found phrase), ``spans``
    (their stretches as character ranges) and ``items`` (ids of the items found, as text;
    empty for an item without id). A null or empty text has no words.
    """
    found = docs.select(
        F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"), F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"))
    blocks = phrase_blocks(benchmark, phrase_words, block_words)
    for block in chain([next(blocks, None)], blocks):
        shipped = docs.sparkSession.sparkContext.broadcast(block)
        found = found.mapInArrow(search_pass(lambda shipped=shipped: shipped.value), found.schema)
    return found


def search_pass(block_of: Callable[[], dict | None]) -> Callable:
    """Adds what one block of phrases finds to the findings so far."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = block_of()
        for batch in batches:
            for rows in text_slices(batch, batch.column(0).field("text"), SHARD_BYTES):
                texts = rows.column(0).field("text")
                words = [(t or b"").translate(TO_WORDS).split() for t in texts.cast(pa.binary()).to_pylist()]
                n_words = np.array([len(w) for w in words])
                spans, items = rows.column(3).to_pylist(), rows.column(4).to_pylist()
                n_hit = rows.column(2).to_numpy().copy()
                if block:
                    hit, pairs = search_shard(words, block)
                    for doc, item in pairs.tolist():
                        items[doc].append(block["names"][item])
                    ends = np.cumsum(n_words)
                    for doc in np.unique(pairs[:, 0]).tolist():
                        text = texts[doc].as_py()
                        new = covered_spans(text, hit[ends[doc] - n_words[doc]:ends[doc]])
                        spans[doc] = merge([*((s["start"], s["end"]) for s in spans[doc]), *new])
                        n_hit[doc] = sum(len(WORD.findall(text[a:b])) for a, b in spans[doc])
                        spans[doc] = [{"start": a, "end": b} for a, b in spans[doc]]
                columns = [rows.column(0), pa.array(n_words), pa.array(n_hit),
                           pa.array(spans, rows.schema.field(3).type), pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, names=rows.schema.names)

    return run


def without_spans(text: str, spans: str) -> str:
    """SQL for a text column without the character ranges in an ascending spans column."""
    start = f"if(i = 0, 0, {spans}[i - 1].end)"
    end = f"if(i = size({spans}), length({text}), {spans}[i].start)"
    pieces = f"transform(sequence(0, size({spans})), i -> substring({text}, {start} + 1, {end} - {start}))"
    return f"if(size({spans}) = 0, {text}, concat_ws('', {pieces}))"


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how many of its words benchmark items cover, and which items."""
    found = find_passages(docs.select("doc_id", "text"), benchmark)
    items = F.array_sort(F.array_distinct("items"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
