"""Formatting conversations by a template that is treated as a black box.

Training needs to know which characters of a formatted conversation came from
which turn, but a template only returns one string. So it is applied to the
first turn, the first two, and so on: what each call adds is the turn's span. A
template that changes what it wrote earlier is found out on the way. Within a
span, two probe texts show where the template's own marks end and begin.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

_CONTROL = "\\<#:"  # the backslash first, as it escapes the others
_ESCAPED = re.compile(r"\\(.)", re.S)
_TEXT = r"([^\\<#:]*+(?:\\.[^\\<#:]*+)*+)"
_TURN = re.compile(f"### {_TEXT}: {_TEXT}</turn>\n", re.S)

FORMATTED = ("conv_id bigint, formatted string, rewrites boolean, "
             "turns array<struct<role:string,start:bigint,end:bigint,text_start:bigint,text_end:bigint>>")


def escape(text: str) -> str:
    """``text`` with a backslash before each character that the template's marks are made of."""
    for character in _CONTROL:
        text = text.replace(character, "\\" + character)
    return text


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return _ESCAPED.sub(r"\1", text)


def marked_turns(turns: list[Turn]) -> str:
    """The standard template: ``### role: text</turn>`` a turn, control characters in role and text escaped."""
    return "".join(f"### {escape(role)}: {escape(text)}</turn>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`marked_turns` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _common(a: str, b: str) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def locate_turns(template: Template, turns: list[Turn]) -> tuple[str, bool, list[tuple[int, int, int, int]]]:
    """The formatted conversation, whether the template rewrote earlier output, and each turn's places.

    The places are start and end of the turn's span and of the text in it. From
    a turn on which the template rewrites, no places can be told: the list ends
    before it.
    """
    done, places = template([]), []
    for k, (role, _) in enumerate(turns):
        now = template(turns[:k + 1])
        if not now.startswith(done):
            return template(turns), True, places
        # Two texts that share nothing show the marks before and after any text.
        one, two = (template([*turns[:k], (role, probe)]) for probe in ("x", "yy"))
        head = _common(one, two)
        tail = _common(one[:head - 1 if head else None:-1], two[:head - 1 if head else None:-1])
        places.append((len(done), len(now), head, len(now) - tail))
        done = now
    return done, False, places


def format_conversations(rows: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row a conversation: ``conv_id``, ``formatted``, ``rewrites`` and ``turns`` with their places.

    ``rows`` hold ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow by
    ``turn``, a null one first; ties by role, then text. Repeated rows are turns
    of their own. Null roles and texts count as empty, rows without ``conv_id``
    form one conversation, other columns are ignored, and no rows give none.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "end", "text_start", "text_end")
        for batch in batches:
            out = []
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                given = [(t["role"], t["text"]) for t in turns]
                formatted, rewrites, places = locate_turns(template, given)
                out.append({"conv_id": conv_id, "formatted": formatted, "rewrites": rewrites, "turns": [
                    {"role": role, **dict(zip(names, p))} for (role, _), p in zip(given, places)]})
            yield from pa.Table.from_pylist(out, schema=_ARROW).to_batches()

    return conversations.mapInArrow(apply, FORMATTED)


_ARROW = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("rewrites", pa.bool_()), ("turns", pa.list_(pa.struct(
    [("role", pa.string()), *((n, pa.int64()) for n in ("start", "end", "text_start", "text_end"))])))])


def conversation_digests(formatted: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """What can be read back from formatted conversations: their turns, and the text that training learns from.

    ``loss_sha256`` is of the unescaped text at the places of all turns of ``learn_role``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in batches:
            rows = []
            for conv_id, text, _, turns in zip(*(c.to_pylist() for c in batch.columns)):
                read = read_turns(text)
                learnt = "".join(unescape(text[t["text_start"]:t["text_end"]]) for t in turns if t["role"] == learn_role)
                rows.append((conv_id, len(read), sha256("".join(f"{r}\n{t}\n" for r, t in read).encode()).hexdigest(),
                             len(learnt), sha256(learnt.encode()).hexdigest(), len(text)))
            if rows:
                types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[
                    "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                        "loss_sha256 string, formatted_chars bigint")
