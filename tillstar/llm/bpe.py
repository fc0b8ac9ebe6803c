"""Byte-pair encoding and decoding of whole texts with forced-boundary splitting.

A byte pair that occurs inside no vocabulary token can never be merged over, so a
cut between its bytes is certain. Texts fall into short fragments at such cuts.
Each fragment is encoded on its own, and few enough differ that almost all of them
are looked up instead of encoded. The concatenated ids equal the tokenizer's own.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from tillstar.llm.columns import list_array, ragged, text_bytes, with_text_results

# Fragments remembered by one worker before it starts afresh, and their ids in all.
MAX_FRAGMENTS = 1_000_000
MAX_FRAGMENT_IDS = 8_000_000

# Bytes of UTF-8 text never include this one, so it can separate fragments.
SEPARATOR = 0xFF

# White space beyond ASCII, as the tokenizer's split pattern sees it.
WIDE_SPACES = "\x85\xa0                　"


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the characters
    from U+0100 on, in ascending order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes of every id. Added tokens stand for their own text."""
    config, byte_of = json.loads(tokenizer_json), byte_alphabet()
    added = {t["id"]: t["content"].encode() for t in config["added_tokens"]}
    plain = {i: bytes(byte_of[c] for c in token) for token, i in config["model"]["vocab"].items() if i not in added}
    both = plain | added
    return [both.get(i, b"") for i in range(max(both) + 1)]


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """For each byte pair (256 * left + right), whether a text may be cut between them.

    Besides pairs inside tokens, those pairs are excluded where a cut could change how
    the pattern that splits words sees either side: after white space, before an
    apostrophe, and inside a character.
    """
    allowed = np.ones((256, 256), bool)
    for token in tokens:
        if len(token) > 1:
            codes = np.frombuffer(token, np.uint8)
            allowed[codes[:-1], codes[1:]] = False
    allowed[[*range(9, 14), *range(28, 33)], :] = False
    allowed[:, ord("'")] = False
    allowed[:, 0x80:0xC0] = False
    return allowed.ravel()


class FragmentEncoder:
    """Encodes and decodes slices of texts; keeps the ids of fragments seen before."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.shown = {byte: char for char, byte in byte_alphabet().items()}
        tokens = token_bytes(tokenizer_json)
        self.cuts = certain_cuts(tokens)
        self.bytes_of = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte_length = np.array([len(t) for t in tokens])
        self.byte_start = np.cumsum(self.byte_length) - self.byte_length
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.start = np.zeros(1 << 14, np.int64)
        self.length = np.zeros(1 << 14, np.int64)
        self.n_ids = 0

    def fragments(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """All fragments of the texts, and how many each text has."""
        cut = np.zeros(len(data), bool)  # whether a cut follows the byte
        cut[:-1] = self.cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        leads = np.flatnonzero((data == 0xC2) | (data >= 0xE1) & (data <= 0xE3))
        for space in map(str.encode, WIDE_SPACES):
            found = leads[leads + len(space) <= len(data)]
            for k, byte in enumerate(space):
                found = found[data[found + k] == byte]
            cut[found + len(space) - 1] = False
        filled = offsets[1:] > offsets[:-1]
        cut[offsets[1:][filled] - 1] = True
        upto = np.concatenate([[0], np.cumsum(cut)])
        marked = np.full(len(data) + int(upto[-1]), SEPARATOR, np.uint8)
        marked[np.arange(len(data)) + upto[:-1]] = data
        return marked[:-1].tobytes().split(bytes([SEPARATOR])), np.diff(upto[offsets])

    def ids_of(self, fragments: list[bytes]) -> list[list[int]]:
        """Plain words go straight to the merge model; the rest also pass the tokenizer's word splitting."""
        texts = [f.decode() for f in fragments]
        plain = [t.removeprefix(" ").isalpha() for t in texts]
        rest = self.tokenizer.encode_batch_fast([t for t, p in zip(texts, plain) if not p], add_special_tokens=False)
        rest_ids = iter([e.ids for e in rest])
        merge = self.tokenizer.model.tokenize
        return [[token.id for token in merge(f.decode("latin-1").translate(self.shown))] if p else next(rest_ids)
                for f, p in zip(fragments, plain)]

    def learn(self, fragments: list[bytes]) -> None:
        """Encode new fragments with the tokenizer and remember their ids."""
        ids = self.ids_of(fragments)
        lengths = np.array([len(x) for x in ids])
        first, total = len(self.known), int(lengths.sum())
        while len(self.start) < first + len(ids):
            self.start, self.length = np.resize(self.start, 2 * len(self.start)), np.resize(self.length, 2 * len(self.length))
        while len(self.ids) < self.n_ids + total:
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.length[first:first + len(ids)] = lengths
        self.start[first:first + len(ids)] = self.n_ids + np.cumsum(lengths) - lengths
        self.ids[self.n_ids:self.n_ids + total] = np.fromiter((i for x in ids for i in x), np.int32, total)
        self.known.update(zip(fragments, range(first, first + len(ids))))
        self.n_ids += total

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        fragments, per_text = self.fragments(data, offsets)
        if len(self.known) > MAX_FRAGMENTS or self.n_ids > MAX_FRAGMENT_IDS:
            self.forget()
        at = np.fromiter(map(self.known.get, fragments, repeat(-1)), np.int64, len(fragments))
        missing = np.flatnonzero(at < 0)
        if len(missing):
            unseen = [fragments[k] for k in missing.tolist()]
            self.learn(list(dict.fromkeys(unseen)))
            at[missing] = np.fromiter(map(self.known.__getitem__, unseen), np.int64, len(unseen))
        lengths = self.length[at]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.concatenate([[0], np.cumsum(per_text)])
        return self.ids[ragged(self.start[at], lengths)], np.diff(upto[ends])

    def decode(self, ids: np.ndarray, per_text: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that aren't UTF-8 become U+FFFD."""
        lengths = self.byte_length[ids]
        data = self.bytes_of[ragged(self.byte_start[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(per_text)])].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> FragmentEncoder:
    """One encoder per worker process and tokenizer."""
    return FragmentEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """A byte-level BPE tokenizer file of the tokenizers library, a few MB at most."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns ``row`` (the input columns), ``ids`` and ``decoded``. A null or empty text
    has no ids and decodes to the empty text. Special tokens written out in a text get
    their own id, as in the tokenizer; none are added.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def compute(texts: pa.Array) -> list[pa.Array]:
        coder = encoder(shipped.value)
        ids, per_text = coder.encode(*text_bytes(texts))
        return [list_array(pa.array(ids), per_text), pa.array(coder.decode(ids, per_text), pa.string())]

    fields = [StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]
    return with_text_results(docs, fields, compute)


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document, the number of tokens and SHA-256 digests of its ids and of its decoded text."""
    coded = encode_texts(docs.select("doc_id", "text"), tokenizer_path)
    return coded.select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
