"""Chat formatting at the level of tokens, with a loss mask.

The text of each turn is encoded on its own, and reserved ids that no text can
produce are spliced in between. The mask of the tokens that a model learns from
is the prefix sum of marks at the borders of assistant texts. Control strings
inside texts are escaped, reversibly, so that a rendered conversation cannot be
mistaken for another one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenseo.llm.bpe_automaton import automaton_of

#: Strings that chat formats use to mark turns, this one's own first.
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>", "<|endoftext|>", "<|startoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_PLAIN = re.compile("|".join(rf"({re.escape(c[0])})(\\*)({re.escape(c[1:])})" for c in sorted(CONTROLS, key=len, reverse=True)))


def _edited(match: re.Match, change: int) -> str:
    first, slashes, rest = (g for g in match.groups() if g is not None)
    return first + "\\" * (len(slashes) + change) + rest if len(slashes) + change >= 0 else match[0]


def escape(text: str) -> str:
    """A backslash more after the first character of each control string: ``</s>`` becomes ``<\\/s>``, and that ``<\\\\/s>``."""
    return _PLAIN.sub(lambda m: _edited(m, 1), text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _PLAIN.sub(lambda m: _edited(m, -1), text)


@dataclass(frozen=True)
class Conversation:
    """What a formatted conversation says when read back from its ids and mask."""

    turns: list[tuple[str, str]]
    learned: str
    rendered: str


class ChatTemplate:
    """Puts turns together and takes them apart; reserved ids follow the vocabulary's last one."""

    def __init__(self, vocabulary: str):
        self.automaton = automaton_of(vocabulary)
        first = max(self.automaton.labels) + 1
        self.turn, self.text, self.end = range(first, first + 3)
        self.reserved = dict(zip((self.turn, self.text, self.end), CONTROLS))

    def segment(self, text: str | None) -> list[int]:
        """Ids of a role or text, escaped."""
        return self.automaton.encode(escape(text or ""))

    def assemble(self, turns: list[tuple[str | None, list[int], list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, loss mask) of turns given as role, the role's ids and the text's ids."""
        pieces, marks, length = [], [], 0
        for role, name, text in turns:
            start = length + len(name) + 2
            if role == "assistant":
                marks += [(start, 1), (start + len(text), -1)]
            pieces += [[self.turn], name, [self.text], text, [self.end]]
            length = start + len(text) + 1
        steps = np.zeros(length + 1, np.int64)
        for place, step in marks:
            steps[place] += step
        return np.concatenate([np.zeros(0, np.int64), *(np.asarray(p, np.int64) for p in pieces)]), np.cumsum(steps)[:length] > 0

    def read(self, ids: np.ndarray, mask: np.ndarray) -> Conversation:
        """Decodes ids and mask; nothing else is needed to get the turns back."""
        borders = np.flatnonzero(ids >= self.turn)
        parts = [self.automaton.decode(part[1:].tolist()) for part in np.split(ids, borders)[1:]]
        turns = [(unescape(role), unescape(text)) for role, text in zip(parts[::3], parts[1::3])]
        rendered = "".join(self.reserved[int(i)] + part for i, part in zip(ids[borders], parts))
        edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
        learned = "".join(unescape(self.automaton.decode(ids[a:b].tolist())) for a, b in zip(edges[::2], edges[1::2]))
        return Conversation(turns, learned, rendered)


def _by_batch(docs: DataFrame, vocabulary: str, work, schema: str) -> DataFrame:
    """Rows that ``work(template, row)`` makes of each row, in Arrow batches."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    shared, arrow = docs.sparkSession.sparkContext.broadcast(vocabulary), to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = ChatTemplate(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_pylist([work(template, row) for row in batch.to_pylist()], arrow)

    return docs.mapInArrow(run, schema)


def format_chats(turns: DataFrame, vocabulary: str) -> DataFrame:
    """One row per conversation: ``conv_id``, ``token_ids`` and ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read. Turns go by number, those that share one by role and text. Null
    roles and texts are empty; rows without a conversation id form one
    conversation. Only texts of the role ``assistant`` are under the mask,
    without the marks around them. Texts are encoded row by row before they
    are brought together, so a task gathers ids of one conversation at a time.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    kind = {f.name: f.dataType.simpleString() for f in rows.schema}
    encoded = _by_batch(
        rows, vocabulary, lambda t, r: r | {"role_ids": t.segment(r["role"]), "text_ids": t.segment(r["text"])},
        f"conv_id {kind['conv_id']}, turn {kind['turn']}, role string, text string, role_ids array<int>, text_ids array<int>",
    )
    grouped = encoded.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "role_ids", "text_ids"))).alias("turns"))
    grouped = grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.role_ids.alias("role_ids"), t.text_ids.alias("text_ids"))).alias("turns"))

    def assemble(template: ChatTemplate, row: dict) -> dict:
        ids, mask = template.assemble([(t["role"], t["role_ids"], t["text_ids"]) for t in row["turns"]])
        return {"conv_id": row["conv_id"], "token_ids": ids.tolist(), "loss_mask": mask.tolist()}

    return _by_batch(grouped, vocabulary, assemble, f"conv_id {kind['conv_id']}, token_ids array<int>, loss_mask array<boolean>")


def read_chats(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """``conv_id``, ``turns`` (role and text), ``learned`` (all text under the mask) and ``rendered``, read from ids and mask alone."""

    def read(template: ChatTemplate, row: dict) -> dict:
        found = template.read(np.array(row["token_ids"], np.int64), np.array(row["loss_mask"], bool))
        return {"conv_id": row["conv_id"], "turns": [{"role": r, "text": t} for r, t in found.turns], "learned": found.learned, "rendered": found.rendered}

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return _by_batch(formatted, vocabulary, read, f"conv_id {kind}, turns array<struct<role: string, text: string>>, learned string, rendered string")
