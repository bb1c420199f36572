"""Chat formatting that can be read back exactly.

Each turn is rendered as ``### role: text</turn>`` and a new line; a conversation is its turns in order. A
backslash takes the next character literally. A rendered turn is read again by a deterministic parser, and
until the parser returns the very role and text, one more class of conflicting content is escaped: first
backslashes, then control strings. Most texts need no escape and stay as they are.

Only assistant texts are under the loss mask. Conversations are read back as a sorted stream of turns, so a
very long one needs no more memory than a short one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.shared import c

START, SEPARATOR, END = "### ", ": ", "</turn>"
ROLE_MARKS = re.compile(r"\\([\s\S])|### |</turn>|: ")
TEXT_MARKS = re.compile(r"\\([\s\S])|### |</turn>")
#: What gets a backslash before it, from the least to all that can conflict.
CONFLICTS = [re.compile(r"(?!)"), re.compile(r"\\"), re.compile(r"\\|### |</turn>"), re.compile(r"\\|### |</turn>|: ")]
TRAINED_ROLE = "assistant"


def _read(rendered: str, at: int, marks: re.Pattern, end: str) -> tuple[str, int]:
    """The unescaped field that starts at ``at``, and the place after the mark that ends it."""
    pieces = []
    while mark := marks.search(rendered, at):
        pieces.append(rendered[at : mark.start()])
        at = mark.end()
        if mark[1] is not None:
            pieces.append(mark[1])
        elif mark[0] == end:
            return "".join(pieces), at
        else:
            break
    raise ValueError(f"expected {end!r} near character {at}")


def parse(rendered: str) -> list[tuple[str, str]]:
    """Roles and texts of rendered turns; a ``ValueError`` if the text is not in the format."""
    turns, at = [], 0
    while at < len(rendered):
        if not rendered.startswith(START, at):
            raise ValueError(f"expected {START!r} at character {at}")
        role, at = _read(rendered, at + len(START), ROLE_MARKS, SEPARATOR)
        text, at = _read(rendered, at, TEXT_MARKS, END)
        if not rendered.startswith("\n", at):
            raise ValueError(f"expected a new line at character {at}")
        at += 1
        turns.append((role, text))
    return turns


def render(role: str | None, text: str | None) -> str:
    """One turn in the format, escaped as far as needed to be read back unchanged."""
    role, text = role or "", text or ""
    for conflict in CONFLICTS:
        mark = lambda value: conflict.sub(lambda m: "\\" + m[0], value)
        rendered = f"{START}{mark(role)}{SEPARATOR}{mark(text)}{END}\n"
        try:
            if parse(rendered) == [(role, text)]:
                return rendered
        except ValueError:
            pass
    raise AssertionError("a fully escaped turn is always readable")


def rendered(role: str | Column, text: str | Column) -> Column:
    """Column with each row's turn in the format. A null role or text counts as empty."""

    @F.pandas_udf("string")
    def of(roles: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([render(r, t) for r, t in zip(roles, texts)], dtype=object)

    return of(role, text)


def format_turns(turns: DataFrame, role_col: str = "role", text_col: str = "text", result_col: str = "formatted") -> DataFrame:
    """``turns`` with the formatted text of each; the texts of a conversation, joined in order, are its format.

    All rows and other columns are kept; ``result_col`` takes the place of a column of that name.
    """
    return turns.withColumn(result_col, rendered(role_col, text_col))


def read_back(formatted: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", formatted_col: str = "formatted") -> DataFrame:
    """One row per conversation with what a reader of its formatted text finds.

    ``n_turns``, ``turns_sha256`` (over role, new line, text, new line of each turn), ``loss_chars`` and
    ``loss_sha256`` (over the assistant texts alone), and ``formatted_chars``. Turns with equal numbers are
    ordered by their formatted text, null numbers come first, and null conversation ids are one conversation.
    """
    rows = formatted.select(c(conversation_col).alias("conversation"), c(turn_col).alias("turn"), c(formatted_col).alias("formatted"))
    kind = dict(rows.dtypes)["conversation"]
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, kind = None, None, None
        for batch in batches:
            done, kind = [], batch.schema.field("conversation").type
            for conversation, text in zip(batch["conversation"].to_pylist(), batch["formatted"].to_pylist()):
                if state is None or conversation != current:
                    if state:
                        done.append((current, *_closed(state)))
                    current, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                    if role == TRAINED_ROLE:
                        state[2] += len(said)
                        state[3].update(said.encode("utf-8", "surrogatepass"))
                state[4] += len(text)
            yield _batch(done, kind)
        if state:
            yield _batch([(current, *_closed(state))], kind)

    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "formatted")
    return ordered.mapInArrow(digests, f"conversation {kind}, {fields}").withColumnRenamed("conversation", conversation_col)


def _closed(state: list) -> tuple:
    return state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)
