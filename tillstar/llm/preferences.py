"""Training examples from pairs of a chosen and a rejected conversation.

The turns that both begin with are rendered once, as the prompt. What follows is rendered
per side, with the ranges that count for the loss: what the assistant says, and the marker
that ends it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The markers of the widespread ChatML form.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"

TURNS = "array<struct<role:string,text:string>>"


def head(turn: str) -> str:
    return f"concat('{OPEN}', {turn}.role, '\\n')"


def body(turn: str) -> str:
    return f"concat({turn}.text, '{CLOSE}')"


def rendered(turns: str) -> str:
    """SQL for some turns as one text."""
    return f"concat_ws('', transform({turns}, t -> concat({head('t')}, {body('t')}, '\\n')))"


def spoken(turns: str) -> str:
    """SQL for the character ranges of rendered turns in which the assistant speaks."""
    span = "array<struct<start:int,end:int>>"
    start = f"a.at + length({head('t')})"
    end = f"{start} + length({body('t')})"
    return (f"aggregate({turns}, struct(0 as at, cast(array() as {span}) as spans), (a, t) -> struct("
            f"cast({end} + 1 as int) as at, if(t.role = 'assistant', array_append(a.spans, "
            f"struct(cast({start} as int) as start, cast({end} as int) as end)), a.spans) as spans), a -> a.spans)")


def cleaned(turns: str) -> str:
    """SQL for turns without nulls, whose texts can't open or close a turn themselves."""
    text = "regexp_replace(coalesce(t.text, ''), r'<\\|(im_(?:start|end))\\|>', '<$1>')"
    return (f"transform(filter(coalesce({turns}, array()), t -> t is not null), "
            f"t -> struct(coalesce(lower(t.role), 'user') as role, {text} as text))")


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render pairs of conversations for preference training.

    pairs has pair_id, and chosen and rejected as arrays of turns with role and text. The
    prompt holds the longest run of turns, equal in role and text, that both begin with.
    Returns pair_id, n_shared (its turns), prompt, and for each side the completion and the
    ranges of it that aren't masked. A side that ends with the shared turns has an empty
    completion, so an equal pair has two. A null conversation has no turns, a null text is
    empty, a turn without role is the user's. Markers inside a text lose their bars.
    """
    sides = pairs.selectExpr("pair_id", f"cast({cleaned('chosen')} as {TURNS}) as chosen",
                             f"cast({cleaned('rejected')} as {TURNS}) as rejected")
    shorter = "least(size(chosen), size(rejected))"
    shared = (f"array_min(filter(sequence(0, {shorter}), k -> k = {shorter} or "
              f"not (get(chosen, k) <=> get(rejected, k))))")
    parted = sides.withColumn("n_shared", F.expr(shared)).selectExpr(
        "pair_id", "n_shared", "slice(chosen, 1, n_shared) as shared",
        "slice(chosen, n_shared + 1, size(chosen)) as chosen",
        "slice(rejected, n_shared + 1, size(rejected)) as rejected")
    return parted.selectExpr(
        "pair_id", "n_shared", f"{rendered('shared')} as prompt",
        f"{rendered('chosen')} as chosen", f"{spoken('chosen')} as chosen_spans",
        f"{rendered('rejected')} as rejected", f"{spoken('rejected')} as rejected_spans")
