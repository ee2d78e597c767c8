"""Chat turns as training text, with typed content parts and a loss mask.

A turn's content is a list of typed parts: text, images, audio and documents.
A visitor walks over them and flattens them into one text. Everything but text
becomes a placeholder; what it stands for and how many tokens it expands to is
recorded in the order of the placeholders. Control strings inside texts and
roles are escaped, so that the formatted text can be read back exactly.

A formatted turn depends on nothing but itself, so a conversation may have any
number of turns; its text is that of its turns in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklens.llm.scratch import written

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}
LOSS_ROLE = "assistant"

PART = "struct<kind: string, text: string, reference: string, units: bigint>"
_FORMATTED = ("formatted string, loss array<struct<start: bigint, stop: bigint>>, "
              "attachments array<struct<kind: string, reference: string, tokens: bigint>>, attachment_tokens bigint")

# What follows the first character of a control string, here and in other common chat templates.
_TAILS = r"\\*(?:\||/?s>|/?INST\]|<SYS>>|</SYS>>|start_of_turn>|end_of_turn>)"
_CONTROL = re.compile(rf"([<\[])(?={_TAILS})")
_ESCAPED = re.compile(rf"([<\[])\\(?={_TAILS})")
_TURN = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*){re.escape(END)}", re.S)


def escaped(text: str) -> str:
    r"""Break every control string by one backslash behind its first character: ``</s>`` becomes ``<\/s>``.

    Control strings that are already broken get one more, so ``unescaped`` restores any text.
    """
    return _CONTROL.sub(r"\1\\", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class PartVisitor:
    """Flattens the parts of one turn; a method per kind of part."""

    def __init__(self, role: str, tokens_per_unit: dict[str, int]):
        self.tokens_per_unit = tokens_per_unit
        self.learned = role == LOSS_ROLE
        self.pieces = [TURN, escaped(role), TEXT]
        self.length = sum(map(len, self.pieces))
        self.loss: list[dict] = []
        self.attachments: list[dict] = []

    def add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def visit(self, part) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_text)(part)

    def visit_text(self, part) -> None:
        start = self.length
        self.add(escaped(part["text"] or ""))
        if self.learned and self.length > start:
            self.loss.append({"start": start, "stop": self.length})

    def visit_image(self, part) -> None:
        self.attach("image", part)

    def visit_audio(self, part) -> None:
        self.attach("audio", part)

    def visit_document(self, part) -> None:
        self.attach("document", part)

    def attach(self, kind: str, part) -> None:
        units = 1 if part["units"] is None else max(0, int(part["units"]))
        self.add(f"<|{kind}|>")
        self.attachments.append({"kind": kind, "reference": part["reference"],
                                 "tokens": units * self.tokens_per_unit[kind]})

    def result(self) -> tuple:
        self.add(END)
        return "".join(self.pieces), self.loss, self.attachments, sum(a["tokens"] for a in self.attachments)


def text_content(text: Column) -> Column:
    """The content of a turn that is nothing but text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"),
                            F.lit(None).cast("string").alias("reference"), F.lit(None).cast("bigint").alias("units")))


def format_turns(turns: DataFrame, tokens_per_unit: dict[str, int] = TOKENS_PER_UNIT) -> DataFrame:
    """Format every turn; one row per row of ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``content``.

    ``content`` is an array of parts (``PART``). The result keeps ``conv_id``
    and ``turn`` and adds

    * ``formatted``: the turn as text, its attachments as placeholders,
    * ``loss``: the stretches of ``formatted`` to learn from, the text of assistant turns,
    * ``attachments``: kind, reference and expanded tokens per placeholder, in order,
    * ``attachment_tokens``: their sum.

    A null role or text counts as empty, null content as no parts, and a part of
    another kind as text. An attachment without ``units`` has one.
    """
    @F.pandas_udf(_FORMATTED)
    def flatten(roles: pd.Series, contents: pd.Series) -> pd.DataFrame:
        found = []
        for role, parts in zip(roles, contents):
            visitor = PartVisitor(role or "", tokens_per_unit)
            for part in parts if parts is not None else ():
                if part is not None:
                    visitor.visit(part)
            found.append(visitor.result())
        return pd.DataFrame(found, columns=["formatted", "loss", "attachments", "attachment_tokens"])

    return (turns.select("conv_id", "turn", flatten(F.col("role").cast("string"), F.col("content")).alias("out"))
            .select("conv_id", "turn", "out.*"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, unescaped; placeholders stay in the text."""
    role, text = _TURN.fullmatch(formatted).groups()
    return unescaped(role), unescaped(text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, fingerprints of what its formatted turns say, to compare a written corpus with its source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text,
    line break per turn), ``loss_chars`` and ``loss_sha256`` (the text to learn
    from) and ``formatted_chars``. Turns count in the order of ``turn``; those
    with the same number in the order of their formatted text.

    Turns stream through a task in order, so memory does not grow with the
    length of a conversation.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        at, turns, said, learned, chars, total = None, 0, None, None, 0, 0

        def row() -> tuple:
            return at, turns, said.hexdigest(), chars, learned.hexdigest(), total

        for batch in batches:
            done = []
            for conversation, text, loss in zip(batch["conv_id"], batch["formatted"], batch["loss"]):
                if said is None or conversation != at:
                    if said is not None:
                        done.append(row())
                    at, turns, said, learned, chars, total = conversation, 0, hashlib.sha256(), hashlib.sha256(), 0, 0
                turns, total = turns + 1, total + len(text)
                for value in read_turn(text):
                    said.update(f"{value}\n".encode())
                for stretch in loss:
                    value = unescaped(text[stretch["start"]:stretch["stop"]])
                    chars += len(value)
                    learned.update(value.encode())
            yield pd.DataFrame(done, columns=names)
        if said is not None:
            yield pd.DataFrame([row()], columns=names)

    return (formatted.where("conv_id is not null")
            .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "formatted", "loss")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").drop("turn")
            .mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long"))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format turns that have plain ``text``, write them, and return the digests of what was written."""
    content = turns.select("conv_id", "turn", "role", text_content(F.col("text")).alias("content"))
    return conversation_digests(written(format_turns(content), "formatted-turns"))
