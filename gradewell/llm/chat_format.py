"""Conversations as training text: a declarative template, a state machine over roles, and a loss mask."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which roles are learned from, and which may follow each other.

    ``follows`` maps each state, the role of the turn before or ``""`` at the start, to the roles that may come
    next. ``control`` lists strings that mean something to a model; inside texts they are broken up by an
    ``escape`` after their first character, which stands before itself, too, so that reading back is exact.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    control: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    escape: str = "\\"


def escaped(text: Column, template: ChatTemplate) -> Column:
    """The text with its control strings broken up; null counts as empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit(template.escape), F.lit(template.escape * 2))
    for control in template.control:
        text = F.replace(text, F.lit(control), F.lit(control[0] + template.escape + control[1:]))
    return text


def unescaped(text: str, template: ChatTemplate) -> str:
    return re.sub(re.escape(template.escape) + "(.)", r"\1", text, flags=re.DOTALL)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``(conv_id, position, segment, text, loss, in_order)``: the text of each conversation in segments.

    ``turns`` has ``conv_id, turn, role, text``. A turn gives three segments: its opening, its text and its end;
    ``loss`` marks the texts of learned roles. The conversation reads as its segments in order of ``position``
    and ``segment``. ``in_order`` is false where the template's state machine doesn't allow the role after the
    one before; such turns are written all the same. Equal turn numbers are ordered by role and text, null ones
    come first; rows without a conv_id form one conversation; null roles and texts are empty. Other columns
    are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    moves = F.array(*(F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after))
    step = F.concat(F.coalesce(F.lag(role).over(order), F.lit("")), F.lit("\n"), role)
    opening = F.concat(F.lit(template.turn_start), F.replace(escaped(role, template), F.lit(template.role_end), F.lit(
        template.escape + template.role_end)), F.lit(template.role_end))
    segments = F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in (
        (opening, F.lit(False)), (escaped(F.col("text"), template), role.isin(*template.learned)),
        (F.lit(template.turn_end), F.lit(False)))))
    return turns.select("conv_id", F.row_number().over(order).alias("position"), F.array_contains(moves, step).alias(
        "in_order"), segments.alias("segments")).select("conv_id", "position", "in_order", F.posexplode(
            "segments").alias("segment", "s")).select("conv_id", "position", "segment", "s.text", "s.loss", "in_order")


def conversation_digests(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Each conversation read back from its formatted segments, as digests that show whether anything was lost.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line feed, text, line feed for each turn), ``loss_chars,
    loss_sha256`` (of all text under the loss mask), ``formatted_chars`` and ``n_out_of_order``, the turns whose role
    may not follow the one before. Segments stream through in order,
    so a conversation of any length needs no more memory than one turn.
    """
    turn = re.compile(re.escape(template.turn_start) + "((?:" + re.escape(template.escape) + ".|[^" + re.escape(
        template.escape) + "])*?)" + re.escape(template.role_end) + "(.*)" + re.escape(template.turn_end), re.DOTALL)
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), (
        "loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), (
            "n_out_of_order", pa.int64())])

    def read(batches):
        now, place, text = None, None, ""

        def ended():
            conv, n, turns, learned, loss, size, astray = now
            return dict(zip(schema.names, (conv, n, turns.hexdigest(), learned, loss.hexdigest(), size, astray)))

        for batch in batches:
            done = []
            for conv, position, piece, loss, in_order in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now[0] != conv:
                    done += [ended()] if now else []
                    now, place = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0], None
                if position != place:
                    place, text = position, ""
                    now[6] += not in_order
                text += piece
                now[5] += len(piece)
                if loss:
                    plain = unescaped(piece, template)
                    now[3] += len(plain)
                    now[4].update(plain.encode())
                if piece == template.turn_end and (found := turn.fullmatch(text)):
                    now[1] += 1
                    for part in found.groups():
                        now[2].update(f"{unescaped(part, template)}\n".encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if now:
            yield pa.RecordBatch.from_pylist([ended()], schema)

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "position", "segment")
    return ordered.select(F.col("conv_id").cast("long"), "position", "text", "loss", "in_order").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, n_out_of_order long")
