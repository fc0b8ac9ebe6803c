"""Token-id files: a compact binary form of an encoded corpus, and its reader.

Ids are ranked by their frequency in the file, so that common ids are small numbers.
A rank takes one to four bytes; two bits in a separate control stream give its width.
A file holds documents in ascending doc_id order and consists of

    8 bytes  magic text
    4 x 8    bytes of the index, of the rank table and of the control stream; number of ids
    index    Arrow stream of doc_id and n_tokens, one row per document
    ranks    unsigned 32-bit id of each rank
    control  two bits per id, lowest bits first: width in bytes less one
    data     the ranks, little-endian

All numbers are little-endian. Decoding looks up the four widths of each control byte
in a table and gathers all ids at once.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.bpe import encoder, read_tokenizer
from tillstar.llm.columns import text_bytes, text_slices

MAGIC = b"TOKRANK1"

# Ids after which a file is closed; it bounds what a writing or reading task holds.
FILE_IDS = 4_000_000

# The widths in bytes of the four ids that each control byte describes.
WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The rank table, the control stream and the data of some ids."""
    counts = np.bincount(ids)
    by_count = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[by_count] = np.arange(len(by_count), dtype=np.uint32)
    ranks = rank_of[ids]
    widths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fields = np.zeros((-(-len(ids) // 4), 4), np.uint8)
    fields.ravel()[:len(ids)] = widths - 1
    control = fields[:, 0] | fields[:, 1] << 2 | fields[:, 2] << 4 | fields[:, 3] << 6
    used = np.arange(4) < widths[:, None]
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    return by_count.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack_ids(table: bytes, control: bytes, data: bytes, n_ids: int) -> np.ndarray:
    """The ids that pack_ids packed."""
    widths = WIDTHS[np.frombuffer(control, np.uint8)].ravel()[:n_ids]
    start = np.cumsum(widths) - widths
    stored = np.frombuffer(data, np.uint8)
    ranks = stored[start].astype(np.uint32)
    for k in range(1, 4):
        wide = np.flatnonzero(widths > k)
        ranks[wide] |= stored[start[wide] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(table, "<u4")[ranks]


def write_file(target: str, doc_ids: pa.Array, n_tokens: np.ndarray, ids: np.ndarray) -> None:
    index = pa.RecordBatch.from_arrays([doc_ids, pa.array(n_tokens)], names=["doc_id", "n_tokens"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, index.schema) as writer:
        writer.write_batch(index)
    parts = [sink.getvalue().to_pybytes(), *pack_ids(ids)]
    sizes = np.array([*map(len, parts[:3]), len(ids)], "<u8").tobytes()
    files, path = fs.FileSystem.from_uri(target)
    with files.open_output_stream(path) as file:
        for part in (MAGIC, sizes, *parts):
            file.write(part)


def read_file(source: str) -> tuple[pa.RecordBatch, np.ndarray]:
    """The index of a file (doc_id, n_tokens) and all its ids."""
    files, path = fs.FileSystem.from_uri(source)
    with files.open_input_stream(path) as file:
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{source} isn't a token-id file")
        index_size, table_size, control_size, n_ids = np.frombuffer(file.read(32), "<u8").tolist()
        index = pa.ipc.open_stream(file.read(index_size)).read_all().combine_chunks()
        table, control, data = file.read(table_size), file.read(control_size), file.read()
    return index.to_batches()[0], unpack_ids(table, control, data, n_ids)


def file_uri(folder: str) -> str:
    """The folder as a URI that Arrow opens; a plain path and Hadoop's file:/path are local."""
    if "://" in folder:
        return folder
    return "file://" + folder.removeprefix("file:")


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> DataFrame:
    """Encode every text, end it with end_id, and write token-id files below folder.

    Documents are written in ascending doc_id order, those without doc_id first. A null
    or empty text has the end id only. Returns the manifest, written to ``folder/manifest``
    and read back: one row per file with path, numbers of documents and ids, and its place
    in the order. Only listed files count: a task that was lost and ran again leaves an
    unlisted file behind.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    target = file_uri(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, held, part, place = encoder(shipped.value), [], 0, 0

        def close() -> pa.RecordBatch:
            keys, counts, ids = (list(x) for x in zip(*held))
            path = f"{target}/{part:06d}-{place:06d}-{uuid.uuid4().hex}.ids"
            counts, ids = np.concatenate(counts), np.concatenate(ids)
            write_file(path, pa.concat_arrays(keys), counts, ids)
            row = [part, place, path, len(counts), len(ids)]
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=names)

        for batch in batches:
            for rows in text_slices(batch, batch.column(2)):
                part = rows.column(0)[0].as_py()
                ids, per_text = coder.encode(*text_bytes(rows.column(2)))
                held.append((rows.column(1), per_text + 1, np.insert(ids, np.cumsum(per_text), end_id)))
                if sum(len(x) for _, _, x in held) >= FILE_IDS:
                    yield close()
                    held, place = [], place + 1
        if held:
            yield close()

    names = ["part", "place", "path", "n_docs", "n_tokens"]
    if target.startswith("file://"):
        fs.LocalFileSystem().create_dir(target.removeprefix("file://"))
    written = ordered.mapInArrow(write, "part long, place long, path string, n_docs long, n_tokens long")
    written.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def from_files(manifest: DataFrame, schema: str,
               columns: Callable[[np.ndarray, np.ndarray], list[pa.Array]]) -> DataFrame:
    """doc_id and start (ids of all documents before it) of each document, and what columns
    makes of a file's ids and the ends of its documents in them."""
    before = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                index, ids = read_file(path)
                counts = index.column(1).to_numpy()
                ends = np.cumsum(counts)
                arrays = [index.column(0), pa.array(start + ends - counts), *columns(ids, ends)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return placed.repartition(max(1, manifest.count()), "path").mapInArrow(read, schema)


def read_token_files(manifest: DataFrame, key_type: str = "long") -> DataFrame:
    """Per document: doc_id, start, and its ids with the end id."""
    def columns(ids: np.ndarray, ends: np.ndarray) -> list[pa.Array]:
        return [pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids.astype(np.int32))]

    return from_files(manifest, f"doc_id {key_type}, start long, ids array<int>", columns)


def checksum_token_files(manifest: DataFrame, key_type: str = "long") -> DataFrame:
    """Per document: doc_id, start, n_tokens, and the CRC-32 of its ids as little-endian 32-bit numbers."""
    def columns(ids: np.ndarray, ends: np.ndarray) -> list[pa.Array]:
        data, cuts = memoryview(ids.astype("<u4").tobytes()), [0, *(4 * ends).tolist()]
        return [pa.array(np.diff(ends, prepend=0)), pa.array([zlib.crc32(data[a:b]) for a, b in zip(cuts, cuts[1:])])]

    return from_files(manifest, f"doc_id {key_type}, start long, n_tokens long, ids_crc32 long", columns)
