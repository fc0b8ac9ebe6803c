"""Secrets in documents: known forms, and other strings that look random.

Everything is column expressions. A text is split at the matches of a pattern, which
gives the place of each match from the lengths of what lies before it. Random-looking
strings are found by the Shannon entropy of a window that slides over each candidate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kind, pattern, and the condition that a match m must meet; kinds in order of precedence.
# Quotes are written as codes, so that the patterns can stand in SQL text.
ASSIGNMENT = (r"(?i:(password|passwd|secret|token|api_?key))[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?"
              r"([A-Za-z0-9+/_.=-]+)")
KINDS = [
    ("assign", ASSIGNMENT, f"length(regexp_extract(m, r'{ASSIGNMENT}', 2)) >= 8"),
    ("access", "AKIA[A-Z0-9]{12,}", "true"),
    ("hex", "[0-9a-f]{32,}", "true"),
]

WINDOW = 16
CANDIDATE = f"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Bits a character that a window must reach, by the class of the candidate's characters. Of
# random windows of the class, about one in 200 has less.
HEX_BITS, ONE_CASE_BITS, MIXED_BITS = 2.6, 3.05, 3.25

# Words, paths, file names and numbers seldom go from letters to digits and back, or change
# case other than where a word begins. Random strings do so three times within a short stretch.
CHANGE = "(?:(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z](?![a-z]{2})))"
UNLIKE_WORDS = f"{CHANGE}.{{1,12}}{CHANGE}.{{1,12}}{CHANGE}"

# Parts of candidates that are no secrets, and candidates that are placeholders.
UUID = "(?<![0-9a-fA-F])[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-fA-F])"
PLACEHOLDER = "(?i)example|placeholder|xxxx|your_"

SPAN = "struct<start:int,kind:int,end:int>"


def matches(kind: int, pattern: str, span: str) -> str:
    """SQL for the matches of a pattern in ``text`` as an array of spans.

    span gives the kept range of a match m as struct(first, last), relative to the match,
    or null. The pieces between matches are split off with the same pattern.
    """
    steps = (f"zip_with(split(text, r'{pattern}', -1), regexp_extract_all(text, r'{pattern}', 0), (gap, m) -> "
             f"struct(length(gap) as gap, coalesce(length(m), 0) as size, if(m is null, null, {span}) as kept))")
    found = (f"struct(cast(a.at + s.gap + s.kept.first as int) as start, {kind} as kind, "
             f"cast(a.at + s.gap + s.kept.last as int) as end)")
    return (f"if(text rlike r'{pattern}', aggregate({steps}, struct(0 as at, cast(array() as array<{SPAN}>) as spans), "
            f"(a, s) -> struct(cast(a.at + s.gap + s.size as int) as at, "
            f"if(s.kept is null, a.spans, array_append(a.spans, {found})) as spans), a -> a.spans), "
            f"cast(array() as array<{SPAN}>))")


def random_range(window: int = WINDOW) -> str:
    """SQL for the range of a candidate m whose windows are random enough, else null.

    A window's entropy is log2(w) - sum(n * log2(n)) / w over the counts n of its
    characters. Each step adds one character and drops one, so only two terms change.
    """
    terms = ", ".join(f"{n * math.log2(n) if n else 0.0!r}D" for n in range(window + 2))
    term = lambda n: f"element_at(t, {n} + 1)"
    codes = "transform(split(m, ''), c -> ascii(c))"
    steps = (f"slice(zip_with({codes}, concat(array_repeat(0, {window}), {codes}), (i, o) -> struct(i as i, o as o)), "
             f"1, length(m))")
    gained = f"{term('(a.counts[s.i] + 1)')} - {term('a.counts[s.i]')}"
    lost = f"if(s.o = 0, 0D, {term('a.counts[s.o]')} - {term('(a.counts[s.o] - 1)')})"
    mass = f"if(s.i = s.o, a.mass, a.mass + {gained} - {lost})"
    counts = ("if(s.i = s.o, a.counts, transform(a.counts, (n, k) -> "
              "cast(n + if(k = s.i, 1, 0) - if(k = s.o and k > 0, 1, 0) as int)))")
    bits = (f"case when m rlike '^[0-9a-fA-F]+$' then {HEX_BITS}D "
            f"when m rlike '[a-z]' and m rlike '[A-Z]' then {MIXED_BITS}D else {ONE_CASE_BITS}D end")
    hot = f"a.at + 1 >= {window} and {math.log2(window)!r}D - {mass} / {window} >= {bits}"
    walk = (f"aggregate({steps}, struct(0 as at, array_repeat(0, 128) as counts, 0D as mass, -1 as first, -1 as last), "
            f"(a, s) -> struct(cast(a.at + 1 as int) as at, {counts} as counts, {mass} as mass, "
            f"cast(if(a.first < 0 and {hot}, a.at + 1 - {window}, a.first) as int) as first, "
            f"cast(if({hot}, a.at + 1, a.last) as int) as last), "
            f"a -> if(a.first < 0, null, struct(a.first as first, a.last as last)))")
    allowed = f"m rlike '{PLACEHOLDER}' or not regexp_replace(m, '{UUID}', '-') rlike '{UNLIKE_WORDS}'"
    return f"if({allowed}, null, element_at(transform(array(array({terms})), t -> {walk}), 1))"


def listed(spans: str) -> str:
    """SQL for spans as text, kind:start:end by start and kind, joined by commas."""
    names = ", ".join(f"'{name}'" for name in [*(k[0] for k in KINDS), "random"])
    return (f"array_join(transform(array_sort({spans}), s -> "
            f"concat_ws(':', element_at(array({names}), s.kind + 1), s.start, s.end)), ',')")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in every text.

    Returns ``row`` (the columns of docs), ``known`` (spans of the listed kinds) and
    ``random`` (random-looking strings that overlap no known one and don't look like words,
    paths or placeholders). A span has start and end in characters and the number of its kind. A null or
    empty text has none.
    """
    rows = docs.select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"))
    whole = "struct(0 as first, length(m) as last)"
    known = [matches(k, pattern, f"if({keep}, {whole}, null)") for k, (_, pattern, keep) in enumerate(KINDS)]
    found = rows.withColumn("text", F.expr("coalesce(row.text, '')")).selectExpr(
        "row", f"concat({', '.join(known)}) as known", f"{matches(len(KINDS), CANDIDATE, random_range())} as likely")
    clear = "filter(likely, r -> not exists(known, k -> k.start < r.end and r.start < k.end))"
    return found.selectExpr("row", "known", f"{clear} as random")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document, how many secrets of each known kind it has, and where they and all others are."""
    counts = [f"cast(size(filter(known, s -> s.kind = {k})) as long) as n_{name}" for k, (name, _, _) in enumerate(KINDS)]
    return find_secrets(docs.select("doc_id", "text")).selectExpr(
        "row.doc_id", *counts, f"sha2({listed('known')}, 256) as base_sha256",
        f"{listed('concat(known, random)')} as spans")
