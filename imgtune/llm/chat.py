"""Chat formatting by incremental rendering, with a loss mask over what the assistant says.

A template is any function from a list of (role, text) turns to a string, so it
can be exchanged without telling this module how it marks turns. The turns are
located from outside: a conversation is rendered with one turn, with two, and
so on, and what a step appends is that turn's span. The text inside the span is
found by rendering the same turn around a probe character. A template whose
longer output does not begin with the shorter one rewrites history; such
conversations are flagged and get no spans, since a mask over them would lie.

Defined results: a null text or role counts as empty. Turns run by ``turn``,
null first, then by role and text; repeated rows are turns of their own. An
empty conversation table gives an empty result. One conversation is rendered
in one task, as its output is one string.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imgtune.session import ship_package

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Strings that structure the instruct format; inside texts they carry one backslash more.
_CONTROL = re.compile(r"([\[<])(\\*)(/?(?:INST|ROLE)\]|/?s>)")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(/?(?:INST|ROLE)\]|/?s>)")
_TURN = re.compile(r"\[INST\](?P<user>.*?)\[/INST\]|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<other>.*?)</s>|(?P<reply>.*?)</s>",
                   re.DOTALL)
#: A private-use character, which marks where a template puts a turn's text.
_PROBE = "\ue000"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def instruct_template(turns: list[Turn]) -> str:
    """``<s>``, then ``[INST]user[/INST]``, ``assistant</s>``, ``[ROLE]any other[/ROLE]text</s>``."""
    parts = ["<s>"]
    for role, text in turns:
        if role == "user":
            parts.append(f"[INST]{escape(text)}[/INST]")
        elif role == "assistant":
            parts.append(f"{escape(text)}</s>")
        else:
            parts.append(f"[ROLE]{escape(role)}[/ROLE]{escape(text)}</s>")
    return "".join(parts)


def parse_instruct(formatted: str) -> list[Turn]:
    """The turns an ``instruct_template`` output holds."""
    turns, at = [], len("<s>")
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if found is None:
            raise ValueError(f"no turn at character {at}")
        at = found.end()
        if found["user"] is not None:
            turns.append(("user", unescape(found["user"])))
        elif found["role"] is not None:
            turns.append((unescape(found["role"]), unescape(found["other"])))
        else:
            turns.append(("assistant", unescape(found["reply"])))
    return turns


def render(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int]] | None]:
    """The formatted conversation and where each turn's text lies in it; None if history is rewritten."""
    done, spans = template([]), []
    for i, (role, _) in enumerate(turns):
        longer = template(turns[:i + 1])
        probed = template([*turns[:i], (role, _PROBE)])
        if not (longer.startswith(done) and probed.startswith(done)):
            return template(turns), None
        start = probed.index(_PROBE, len(done))
        stop = len(longer) - (len(probed) - start - 1)
        spans.append((start, stop))
        done = longer
    return done, spans


def format_conversations(conversations: DataFrame, template: Template = instruct_template) -> DataFrame:
    """One row per conversation: conv_id, formatted, spans and rewrites_history.

    ``spans`` has each turn's role, the start and end of its text in
    ``formatted`` in characters, and whether it counts towards the loss.
    """
    ship_package(conversations.sparkSession)
    turns = (conversations.groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                said = [(t["role"], t["text"]) for t in batch.column("turns")[i].as_py()]
                formatted, spans = render(said, template)
                marks = None if spans is None else [
                    {"role": role, "start": start, "stop": stop, "loss": role == "assistant"}
                    for (role, _), (start, stop) in zip(said, spans)]
                yield pa.RecordBatch.from_pylist(
                    [{"conv_id": batch.column("conv_id")[i].as_py(), "formatted": formatted, "spans": marks,
                      "rewrites_history": spans is None}], schema=_FORMATTED)

    return turns.mapInArrow(run, "conv_id long, formatted string, spans array<struct<role: string, start: int, "
                                 "stop: int, loss: boolean>>, rewrites_history boolean")


_FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("formatted", pa.string()),
    ("spans", pa.list_(pa.struct([("role", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("loss", pa.bool_())]))),
    ("rewrites_history", pa.bool_())])


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """What an instruct-formatted table says, read back from its strings and loss masks.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per
    turn), loss_chars and loss_sha256 (all text under the loss mask) and
    formatted_chars.
    """
    ship_package(formatted.sparkSession)

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = parse_instruct(row["formatted"])
                learned = "".join(unescape(row["formatted"][s["start"]:s["stop"]]) for s in row["spans"] or () if s["loss"])
                rows.append((row["conv_id"], len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                             len(learned), digest(learned), len(row["formatted"])))
            columns = zip(*rows) if rows else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return formatted.select("conv_id", "formatted", "spans").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
