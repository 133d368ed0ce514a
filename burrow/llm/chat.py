"""Format conversations for training from a declarative template, and read them back.

A finite-state machine over roles checks the order of turns.  Each turn becomes text segments,
each with a flag that says whether a model is trained on it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written, which roles are trained on, and which role may follow which."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    #: For each role, "" before the first turn, the roles that may come next.
    order: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("", ("system", "user")), ("system", ("user",)), ("user", ("assistant",)),
        ("assistant", ("user",)))
    #: Strings that mean something to a model; inside texts they are broken up.
    control: tuple[str, ...] = (
        "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
        "<<SYS>>", "<</SYS>>")

    def pattern(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, ("\\", *self.control))))


def escape(text: str, pattern: re.Pattern) -> str:
    """Double every backslash, and put one after the first character of control strings."""
    return pattern.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S) if "\\" in text else text


def _format_batches(template: Template):
    pattern, order = template.pattern(), dict(template.order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, number = object(), "", 0
        for batch in batches:
            numbers, segments, allowed = [], [], []
            for own, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if own != conv:
                    conv, state, number = own, "", 0
                role = role or ""
                trained = role in template.trained_roles
                numbers.append(number)
                allowed.append(role in order.get(state, ()))
                segments.append([
                    {"text": template.before_role + escape(role, pattern) + template.after_role,
                     "loss": False},
                    {"text": escape(text or "", pattern), "loss": trained},
                    {"text": template.after_text, "loss": False}])
                state, number = role, number + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(numbers, pa.int64()), pa.array(allowed, pa.bool_()),
                 pa.array(segments, pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])))],
                names=["conv_id", "number", "allowed", "segments"])
    return run


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn: conv_id, number, allowed, segments (text and loss flag of each).

    ``conversations`` has conv_id, turn, role and text.  A conversation's rows stand together in
    the order of ``turn``, those without one last; rows of the same turn in the order of role and text.  ``allowed`` is
    false where the role must not follow the one before; the turn is written all the same.  A
    null role or text is empty.  Repeated rows are turns of their own.

    Tasks stream their rows, so a very long conversation is never held in memory.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
            .mapInArrow(_format_batches(template), f"conv_id {kind}, number long, allowed boolean, "
                                                   "segments array<struct<text: string, loss: boolean>>"))


def parse_turn(written: str, template: Template) -> tuple[str, str]:
    """Role and text of a turn as it was written."""
    body = written.removeprefix(template.before_role)
    role, _, body = body.partition(template.after_role)
    return unescape(role), unescape(body[:body.index(template.after_text)])


def _digest_batches(template: Template):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars",
                 "all_allowed"]
        kind, now = None, None

        def row(done: list[list]) -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            rows = [[c, n, t.hexdigest(), k, x.hexdigest(), f, a] for c, n, t, k, x, f, a in done]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], types[i]) for i in range(len(types))], names=names)

        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for own, allowed, segments in zip(*(batch.column(c).to_pylist()
                                                for c in ("conv_id", "allowed", "segments"))):
                if now is None or own != now[0]:
                    if now is not None:
                        done.append(now)
                    now = [own, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                written = "".join(s["text"] for s in segments)
                role, text = parse_turn(written, template)
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                for s in segments:
                    if s["loss"]:
                        trained = unescape(s["text"])
                        now[3] += len(trained)
                        now[4].update(trained.encode())
                now[5] += len(written)
                now[6] &= allowed
            yield row(done)
        if now is not None:
            yield row([now])
    return run


def digest_formatted(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted conversations back and sum each one up in a row.

    ``formatted`` comes straight from ``format_conversations``.  Columns: conv_id, n_turns,
    turns_sha256 (of role, line feed, text, line feed for each turn), loss_chars and
    loss_sha256 (of all text a model is trained on), formatted_chars, all_allowed.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(_digest_batches(template), (
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, all_allowed boolean"))
