"""Formatting conversations as training text with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What each turn becomes, piece by piece; ``{role}`` and ``{text}`` stand for the turn's own.
TEMPLATE = ("<|im_start|>", "{role}", "\n", "{text}", "<|im_end|>\n")
#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"
#: Which role may follow which state; a state is named by the last role.
TURNS = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


def escaped(text: Column) -> Column:
    """The text without ``<|``: a backslash goes between, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escaped_role(role: Column) -> Column:
    """A role on one line; usual roles stay as they are."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def formatted(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id, valid, segments, formatted`` of every conversation.

    ``segments`` are pieces of text, each with its loss flag, and ``formatted`` is all of them
    together.  Only the texts of the assistant carry loss.  ``valid`` tells whether the roles came
    in an order that ``TURNS`` allows; others are formatted too.  Turns are sorted by number, then
    role and text, null first.  Null roles and texts are empty.  Rows without a conversation id
    form one conversation.  Repeated rows are repeated turns.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("t"))
    allowed = F.create_map(*[F.lit(x) for state, roles in TURNS.items() for role in roles for x in (f"{state}>{role}", role)])
    state = F.aggregate("turns", F.lit("start"), lambda s, t: F.coalesce(F.element_at(allowed, F.concat(s, F.lit(">"), t["role"])), F.lit("out of order")))

    def pieces(t: Column) -> Column:
        own = {"{role}": escaped_role(t["role"]), "{text}": escaped(t["text"])}
        return F.array(*[F.struct(own.get(p, F.lit(p)).alias("text"), ((t["role"] == LEARNED_ROLE) & F.lit(p == "{text}")).alias("loss")) for p in TEMPLATE])

    done = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    done = done.select("conv_id", (state != "out of order").alias("valid"), F.flatten(F.transform("turns", pieces)).alias("segments"))
    return done.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_back(chats: DataFrame) -> DataFrame:
    """``chats`` with ``turns`` (role and text of each turn) and ``learned``, the text under the loss mask, as they were before formatting."""
    whole = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"
    roles, texts = (F.regexp_extract_all("formatted", F.lit(whole), F.lit(i)) for i in (1, 2))
    return (chats.withColumn("turns", F.zip_with(roles, texts, lambda r, t: F.struct(unescaped_role(r).alias("role"), unescaped(t).alias("text"))))
            .withColumn("learned", F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")))
