"""Language identification of mixed texts, word by word.

The script of a word narrows the languages it can belong to. A naive Bayes model over
letter trigrams scores the word in each of them, and a Viterbi pass with a penalty for
every switch of language labels stretches of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from tillstar.llm.columns import list_array, with_text_results

# Training documents at most (in expectation); a trigram model is settled well before.
TRAINING_DOCS = 12_000
TRAINING_PARTS = 12

# Log-probability that a switch of language between two words must earn back.
SWITCH_PENALTY = 12.0

FEATURES = 1 << 15
# Words of a document that are searched in one go; documents are cut into such blocks.
BLOCK = 64
# Text labelled at once; a task's Python process takes up to a hundred times as much memory for it.
SLICE_BYTES = 1 << 20
# A word in a script that a language's training text doesn't use.
EXCLUDED = -1e4
# Share of a language's training letters from which a script counts as used.
SCRIPT_SHARE = 0.01

# First code points of Unicode ranges and the script of the letters from there on.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0780, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"), (0x0B00, "other"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1380, "other"), (0x1780, "Khmer"), (0x1800, "other"),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"),
    (0xA000, "other"), (0xAC00, "Hangul"), (0xD800, "other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB1D, "Hebrew"),
    (0xFB50, "Arabic"), (0xFF00, "Latin"), (0xFF66, "Kana"), (0xFFA0, "other"), (0x20000, "Han"), (0x40000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@lru_cache(maxsize=1)
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Whether each code point is a letter, and its script."""
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    starts = np.array([start for start, _ in SCRIPTS])
    numbers = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS], np.uint8)
    return letter, numbers[np.searchsorted(starts, np.arange(0x110000), "right") - 1]


class Words:
    """The words (runs of letters) of some texts, with a feature and a script per letter."""

    def __init__(self, texts: list[str]):
        letter, script = character_tables()
        # A blank after each text keeps words of neighbours apart. One code point stays one:
        # lower() may lengthen a text, so it is only used where it doesn't.
        lowered = [t if len(low := t.lower()) != len(t) else low for t in texts]
        codes = np.frombuffer((" ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = letter[codes]
        edge = np.diff(inside.astype(np.int8), prepend=0)
        self.starts, self.ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        self.text = np.searchsorted(text_ends, self.starts, "right")
        self.text_starts = text_ends - [len(t) + 1 for t in texts]
        at = np.flatnonzero(inside)
        shown = np.where(inside, codes, 0).astype(np.uint64)
        mixed = (shown[at - 1] * np.uint64(0x9E3779B97F4A7C15) + shown[at] * np.uint64(0xC2B2AE3D27D4EB4F)
                 + shown[np.minimum(at + 1, len(codes) - 1)] * np.uint64(0x165667B19E3779F9))
        self.features = ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(49)).astype(np.int64)
        self.letter_scripts = script[codes[at]]
        self.lengths = self.ends - self.starts
        self.first_letter = np.cumsum(self.lengths) - self.lengths


def learn(labelled: DataFrame, training_docs: int = TRAINING_DOCS) -> dict | None:
    """Trigram and script statistics per language, from text and lang of labelled documents.

    Rows without text or lang teach nothing. Of more rows than training_docs, a sample of
    about that size is taken by a hash of the text. Returns None if nothing is left.
    """
    usable = labelled.where("text is not null and lang is not null").select("text", "lang")
    share = min(1.0, training_docs / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= int(share * 1_000_003))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in sorted(set(langs)):
                for k in range(0, len(texts), 500):
                    words = Words([t for t, own in zip(texts[k:k + 500], langs[k:k + 500]) if own == lang])
                    seen = np.concatenate([np.bincount(words.features, minlength=FEATURES),
                                           np.bincount(words.letter_scripts, minlength=len(SCRIPT_NAMES))])
                    totals[lang] = totals.get(lang, 0) + seen
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array(
            [t.astype("<i8").tobytes() for t in totals.values()], pa.binary())], names=["lang", "counts"])

    totals: dict[str, np.ndarray] = {}
    for lang, counts in sample.repartition(TRAINING_PARTS).mapInArrow(count, "lang string, counts binary").toLocalIterator():
        totals[lang] = totals.get(lang, 0) + np.frombuffer(counts, "<i8")
    totals = {lang: t for lang, t in totals.items() if t.any()}
    if not totals:
        return None
    langs = sorted(totals)
    trigrams = np.stack([totals[lang][:FEATURES] for lang in langs], 1) + 0.2
    scripts = np.stack([totals[lang][FEATURES:] for lang in langs], 1)
    return {"langs": langs, "scores": np.log(trigrams / trigrams.sum(0)).astype(np.float32),
            "uses": scripts >= SCRIPT_SHARE * scripts.sum(0)}


def word_scores(words: Words, model: dict) -> np.ndarray:
    """Log-probability of each word in each language that uses its script."""
    if not len(words.starts):
        return np.zeros((0, len(model["langs"])))
    scores = np.add.reduceat(model["scores"][words.features], words.first_letter, axis=0).astype(np.float64)
    uses = model["uses"][words.letter_scripts[words.first_letter]]
    # A script that no language uses excludes none.
    return scores + np.where(uses | ~uses.any(1, keepdims=True), 0, EXCLUDED)


def label_words(scores: np.ndarray, per_text: np.ndarray, penalty: float) -> np.ndarray:
    """The most likely language of every word, texts in a row, if each switch costs penalty.

    Texts are cut into blocks. The best way through a block from each language to each
    other one is found for all blocks at once; then blocks are chained, and at last the
    words inside the blocks get their labels.
    """
    n_langs = scores.shape[1]
    blocks = -(-per_text // BLOCK)
    first = np.cumsum(blocks) - blocks
    text = np.repeat(np.arange(len(per_text)), per_text)
    inside = np.arange(len(scores)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    row, place = first[text] + inside // BLOCK, inside % BLOCK
    padded = np.zeros((int(blocks.sum()), BLOCK, n_langs))
    padded[row, place] = scores

    through = np.full((len(padded), n_langs, n_langs), -np.inf)
    through[:, np.arange(n_langs), np.arange(n_langs)] = 0
    for k in range(BLOCK):
        through = np.maximum(through, through.max(2, keepdims=True) - penalty) + padded[:, None, k]

    best = np.zeros((len(per_text), n_langs))
    came_from = np.zeros((len(padded), n_langs), np.int64)
    for k in range(int(blocks.max(initial=0))):
        left = np.flatnonzero(blocks > k)
        ways = best[left][:, :, None] + through[first[left] + k]
        came_from[first[left] + k], best[left] = ways.argmax(1), ways.max(1)
    entry, leave = np.zeros(len(padded), np.int64), np.zeros(len(padded), np.int64)
    state = best.argmax(1)
    for k in reversed(range(int(blocks.max(initial=0)))):
        left = np.flatnonzero(blocks > k)
        leave[first[left] + k] = state[left]
        state[left] = entry[first[left] + k] = came_from[first[left] + k, state[left]]

    value = np.full((len(padded), n_langs), -np.inf)
    value[np.arange(len(padded)), entry] = 0
    previous = np.zeros((BLOCK, len(padded), n_langs), np.uint8 if n_langs < 256 else np.int64)
    for k in range(BLOCK):
        top = value.argmax(1)
        jump = value.max(1) - penalty
        previous[k] = np.where(value >= jump[:, None], np.arange(n_langs), top[:, None])
        value = np.maximum(value, jump[:, None]) + padded[:, k]
    labels = np.zeros((len(padded), BLOCK), np.int64)
    for k in reversed(range(BLOCK)):
        labels[:, k] = leave
        leave = previous[k, np.arange(len(padded)), leave]
    return labels[row, place]


def label_texts(texts: list[str], model: dict, penalty: float) -> tuple[list[str], list[float], np.ndarray, list[dict]]:
    """Per text its main language, that language's share of the letters, the number of spans, and all spans."""
    words = Words(texts)
    labels = label_words(word_scores(words, model), np.bincount(words.text, minlength=len(texts)), penalty)
    letters = np.bincount(words.text * len(model["langs"]) + labels, words.lengths, len(texts) * len(model["langs"]))
    letters = letters.reshape(len(texts), -1)
    total = letters.sum(1)
    main = [model["langs"][k] if some else "und" for k, some in zip(letters.argmax(1).tolist(), total > 0)]
    opens = np.flatnonzero((np.diff(words.text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    closes = np.append(opens[1:], len(labels))[:len(opens)] - 1
    owner = words.text[opens]
    starts, ends = words.starts[opens] - words.text_starts[owner], words.ends[closes] - words.text_starts[owner]
    spans = [{"start": a, "end": b, "lang": model["langs"][k]}
             for a, b, k in zip(starts.tolist(), ends.tolist(), labels[opens].tolist())]
    return main, (letters.max(1) / np.maximum(total, 1)).tolist(), np.bincount(owner, minlength=len(texts)), spans


def identify(docs: DataFrame, model: dict | None, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Label the languages of every text.

    Returns ``row`` (the columns of docs), ``lang_pred`` (the language of most letters, of
    equals the first by name), ``score`` (its share of the letters, 0 to 1) and ``lang_spans``
    (stretches in one language, as character ranges). A null text, one without letters, or
    any text if nothing was learned, is ``und`` with score 0 and no spans.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    span = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()),
                       StructField("lang", StringType())])

    def compute(column: pa.Array) -> list[pa.Array]:
        texts = [t or "" for t in column.to_pylist()]
        if shipped.value is None:
            main, score, n_spans, spans = ["und"] * len(texts), [0.0] * len(texts), np.zeros(len(texts), np.int64), []
        else:
            main, score, n_spans, spans = label_texts(texts, shipped.value, penalty)
        kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
        return [pa.array(main), pa.array(score, pa.float64()), list_array(pa.array(spans, kind), n_spans)]

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()),
              StructField("lang_spans", ArrayType(span))]
    return with_text_results(docs, fields, compute, max_bytes=SLICE_BYTES)


def held_out(doc_id: str = "doc_id") -> str:
    """SQL for whether a document is one of the third that models never learn from."""
    return f"coalesce(crc32(cast({doc_id} as string)) % 3 = 1, false)"


def predict_languages(docs: DataFrame) -> DataFrame:
    """Learn from two thirds of the documents and predict the language of all."""
    model = learn(docs.where(f"not {held_out()}"))
    found = identify(docs.select("doc_id", "text"), model)
    return found.selectExpr("row.doc_id", f"{held_out('row.doc_id')} as held_out", "lang_pred", "score")
