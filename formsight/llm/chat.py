"""Conversations as training text, with a loss mask.

A template declares how turns are marked and which role may follow which. A
finite-state machine walks the turns of a conversation and reports the first
one that breaks the order; the text is written either way. Control strings
inside texts are escaped, so the turns can be read back from the output.
Everything is a Spark SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsight.llm.common import whole_text


@dataclass(frozen=True)
class Template:
    """Marks around a turn, the roles that are trained on, and the allowed order.

    A turn is ``head``, its role, ``colon``, its text and ``tail``. ``order`` maps
    each state (the role before, or ``start``) to the roles that may come next.
    """

    head: str = "### "
    colon: str = ": "
    tail: str = "</turn>\n"
    trained: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


    @property
    def control(self) -> tuple[str, ...]:
        """Strings that mark a turn and so may not stand in a text as they are."""
        return self.head, self.tail.strip()


def _break(text: Column, mark: str) -> Column:
    return F.replace(text, F.lit(mark), F.lit(mark[0] + "\\" + mark[1:]))


def escape(text: Column, template: Template = Template()) -> Column:
    r"""Double every backslash, then break control strings with one after their first character."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in template.control:
        text = _break(text, mark)
    return text


def unescape(text: Column) -> Column:
    """The inverse of ``escape``: a backslash stands for the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, ``formatted``, ``broken_turn``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by number, then role and text; repeated rows are
    kept, and a null role or text counts as empty. ``segments`` are the pieces of
    ``formatted`` with their ``loss`` flag: true for the texts of trained roles
    only. ``broken_turn`` is the position (from 1) of the first turn whose role
    may not stand there, null if all may.
    """
    turn = F.struct("turn", whole_text("role").alias("role"), whole_text("text").alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    order = F.create_map(*[x for state, roles in template.order.items()
                           for x in (F.lit(state), F.array(*map(F.lit, roles)))])
    walk = F.aggregate(
        "_turns", F.struct(F.lit("start").alias("state"), F.lit(0).alias("at"), F.lit(0).alias("broken")),
        lambda s, t: F.struct(
            t["role"].alias("state"), (s["at"] + 1).alias("at"),
            F.when((s["broken"] == 0) & ~F.coalesce(
                F.array_contains(F.try_element_at(order, s["state"]), t["role"]), F.lit(False)),
                s["at"] + 1).otherwise(s["broken"]).alias("broken")),
        lambda s: F.nullif(s["broken"], F.lit(0)))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("_turns", lambda t: F.array(
        segment(F.concat(F.lit(template.head), _break(escape(t["role"], template), template.colon),
                         F.lit(template.colon)), F.lit(False)),
        segment(escape(t["text"], template), t["role"].isin(*template.trained)),
        segment(F.lit(template.tail), F.lit(False)))))
    out = grouped.select("conv_id", segments.alias("segments"), walk.alias("broken_turn"))
    return out.select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "broken_turn")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation: array of ``role`` and ``text``."""
    pieces = F.split(formatted, rf"\Q{template.tail}\E")
    def turn(piece: Column) -> Column:
        body = F.substr(piece, F.lit(len(template.head) + 1), F.length(piece))
        at = F.instr(body, F.lit(template.colon))
        return F.struct(unescape(F.substr(body, F.lit(1), at - 1)).alias("role"),
                        unescape(F.substr(body, at + len(template.colon), F.length(body))).alias("text"))
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def digest(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Sizes and hashes of what can be read back from formatted conversations.

    ``turns_sha256`` covers role and text of all turns, each followed by a line
    feed; ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the loss mask.
    """
    trained = F.array_join(F.filter("segments", lambda x: x["loss"])["text"], "")
    rows = formatted.select("conv_id", "broken_turn", "formatted", unescape(trained).alias("_loss"),
                            read_turns(F.col("formatted"), template).alias("_turns"))
    turns = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "broken_turn")
