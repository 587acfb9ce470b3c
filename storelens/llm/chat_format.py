"""Chat formatting: rebuild conversations from their event log and render them for training.

Events are dealt by conversation and sorted by sequence, so each task folds them
one after the other: a ``message`` event opens a turn, ``delta`` adds text to it,
``edit`` replaces its text, ``regenerate`` clears it for the deltas that follow.
Events may name an earlier turn; they are sorted to it before folding. Only one
turn is held in memory, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.common import partitions

START, END = "<|im_start|>", "<|im_end|>\n"
SEGMENTS = "conv_id bigint, turn bigint, formatted string, mask_start bigint, mask_end bigint"
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
           "formatted_chars bigint")


def escape(text: str) -> str:
    """Break up control strings: ``<|`` becomes ``<\\|``; one backslash more where some are there already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn in the template, and where in it the text that counts for the loss lies."""
    name = escape(role).replace("\\", "\\\\").replace("\n", "\\n")
    head = f"{START}{name}\n"
    body = escape(text)
    at = len(head)
    return head + body + END, at, at + len(body) if role == "assistant" else at


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    name, body = formatted.removeprefix(START).removesuffix(END).split("\n", 1)
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name)
    return unescape(role), unescape(body)


def fold(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold sorted events into rendered turns, one row each, in order."""
    conv, turn, role, parts, place = None, 0, None, [], None
    for batch in batches:
        out = []

        def close():
            if role is not None:
                out.append((conv, turn, *render(role, "".join(parts))))

        for c, at, kind, r, text in zip(*(batch[k].tolist() for k in ("conv_id", "place", "kind", "role", "text"))):
            c = None if pd.isna(c) else int(c)
            if kind == "message" or role is None or c != conv or at != place:
                close()
                turn = turn + 1 if role is not None and c == conv else 0
                conv, role, parts, place = c, r, [text], at
            elif kind == "delta":
                parts.append(text)
            else:  # an edit brings the whole new text, a regeneration starts from what it brings
                parts = [text]
        yield _frame(out, SEGMENTS)
    if role is not None:
        yield _frame([(conv, turn, *render(role, "".join(parts)))], SEGMENTS)


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    fields = [f.strip().split() for f in schema.split(",")]
    df = pd.DataFrame(rows, columns=[name for name, _ in fields], dtype=object)  # floats would round large ids
    return df.astype({name: "Int64" if kind == "bigint" else object for name, kind in fields})


def format_conversations(events: DataFrame) -> DataFrame:
    """Rendered turns of every conversation, conversation by conversation and in order.

    Events have conv_id, seq, kind, role and text, and may have ``turn``: the turn
    (from 0) that a delta, an edit or a regeneration is for, by default the one open
    at that point. Those for a turn that never came make one of their own. Other
    columns are ignored.
    ``mask_start`` to ``mask_end`` is the assistant's text inside ``formatted``
    (empty for other roles). A null text or role is empty, a null conv_id is a
    conversation of its own, a null or unknown kind is a ``message``. Events with
    one seq follow in order of kind (messages first), role and text; repeated
    rows count. An empty table gives no rows.
    """
    known = F.col("kind").isin("delta", "edit", "regenerate")
    named = F.col("turn").cast("long") if "turn" in events.columns else F.lit(None).cast("long")
    rows = events.select(
        F.col("conv_id").cast("long").alias("conv_id"), "seq", F.when(known, named).alias("named"),
        F.when(known, F.col("kind")).otherwise("message").alias("kind"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("conv_id"), F.col("seq"), F.col("kind") != "message", "kind", "role", "text"]
    place = F.lit(0).cast("long")
    dealt = rows.repartition(partitions(events.sparkSession), "conv_id")
    if "turn" in events.columns:
        so_far = Window.partitionBy("conv_id").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, 0)
        place = F.coalesce("named", F.count(F.when(F.col("kind") == "message", 1)).over(so_far) - 1)
    return (dealt.withColumn("place", place).sortWithinPartitions("conv_id", "place", *order[1:])
            .select(F.col("conv_id").cast("string"), "place", "kind", "role", "text").mapInPandas(fold, SEGMENTS))


def read_back(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest conversations from their rendered turns alone."""
    conv, state = None, None
    for batch in batches:
        out = []
        for c, text, a, b in zip(*(batch[k].tolist() for k in ("conv_id", "formatted", "mask_start", "mask_end"))):
            c = None if pd.isna(c) else int(c)
            if state is None or c != conv:
                if state:
                    out.append(_digest(conv, state))
                conv, state = c, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, said = parse(text)
            learned = unescape(text[int(a):int(b)])
            state[0] += 1
            state[1].update(f"{role}\n{said}\n".encode())
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += len(text)
        yield _frame(out, DIGESTS)
    if state:
        yield _frame([_digest(conv, state)], DIGESTS)


def _digest(conv, state) -> tuple:
    turns, said, chars, learned, size = state
    return conv, turns, said.hexdigest(), chars, learned.hexdigest(), size


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given by turn (conv_id, turn, role, text) and digest what the output says."""
    events = turns.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    formatted = format_conversations(events).withColumn("conv_id", F.col("conv_id").cast("string"))
    return formatted.mapInPandas(read_back, DIGESTS)
