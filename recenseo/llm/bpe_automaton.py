"""BPE encoding and decoding by a search for tokens that may stand side by side.

A token sequence is what BPE produces exactly if each two neighbours in it are
what BPE makes of their joined bytes. So a word is encoded by a longest-match
search with backtracking, and a test of two tokens, which goes back through the
merges that made them, says whether one may follow the other.

This is an automaton with a state for each token, but its transitions are not
compiled beforehand: the table would have a row and a column for each token,
some 2.5 billion cells, and texts need few of them. Results of the test are
kept in a bounded table instead.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recenseo.llm.tables import text_or_empty
from recenseo.llm.vocabulary import WordCache, parse_vocabulary, split_words


class TokenAutomaton:
    """Which tokens may follow each other, with an encoder and a decoder."""

    def __init__(self, content: str, table_limit: int = 400_000):
        vocabulary = parse_vocabulary(content)
        self.labels, self.segments, self.specials = vocabulary.labels, vocabulary.segments, vocabulary.specials
        self.parts = {made: (left, right, rank) for rank, (left, right, made) in enumerate(vocabulary.merges)}
        self.ranks = {(left, right): rank for rank, (left, right, _) in enumerate(vocabulary.merges)}
        specials = set(vocabulary.specials.values())
        self.arcs = {label: i for i, label in self.labels.items() if i not in specials}
        self.lengths = {i: len(label) for label, i in self.arcs.items()}
        self.trie, self.at_node, self.shorter = self._byte_trie()
        self.table: dict[int, bool] = {}
        self.table_limit = table_limit
        self.words = WordCache(self.encode_word)

    def _byte_trie(self) -> tuple[dict[int, int], list[int], dict[int, int]]:
        """(steps by node and byte, the token that ends at each node or -1, each token's longest shorter prefix or -1)."""
        steps: dict[int, int] = {}
        tokens, shorter = [-1], {}
        for label in sorted(self.arcs):  # prefixes come first
            node, prefix = 0, -1
            for byte in label:
                if tokens[node] >= 0:
                    prefix = tokens[node]
                node = steps.setdefault(node << 8 | byte, len(tokens))
                if node == len(tokens):
                    tokens.append(-1)
            tokens[node] = self.arcs[label]
            shorter[self.arcs[label]] = prefix
        return steps, tokens, shorter

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` can follow ``state``, the last token read."""
        cell = state << 20 | token
        found = self.table.get(cell)
        if found is None:
            if len(self.table) >= self.table_limit:
                self.table.clear()
            found = self.table[cell] = self._may_follow(state, token)
        return found

    def _may_follow(self, state: int, token: int) -> bool:
        """Goes back through the merges that made the two tokens, latest first.

        Whatever stands side by side at the border after the merges up to a
        rank must not be what a merge takes before either side is made whole.
        """
        last = len(self.ranks)
        left, right, left_made, right_made = state, token, last, last
        while True:
            taken = self.ranks.get((left, right), last)
            # an equal rank means that the left side's own merge comes first, being further left
            if taken < left_made and taken < right_made or taken == right_made < left_made:
                return False
            _, left_part, left_rank = self.parts.get(left, (0, 0, -1))
            right_part, _, right_rank = self.parts.get(right, (0, 0, -1))
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                left, left_made = left_part, left_rank
            elif right_rank > left_rank:
                right, right_made = right_part, right_rank
            else:  # the same merge made both: the left one first
                right, right_made = right_part, right_rank

    def longest_arc(self, word: bytes, start: int) -> int:
        """The longest token that ``word`` has at ``start``; the byte trie of the labels is a table too."""
        node, found, step = 0, -1, self.trie.get
        for i in range(start, len(word)):
            node = step(node << 8 | word[i])
            if node is None:
                break
            token = self.at_node[node]
            if token >= 0:
                found = token
        return found

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """The one sequence of tokens that BPE makes of ``word``.

        Takes the longest token, a shorter one where that may not follow the
        token before, and steps back from an offset that turns out to lead nowhere. Each
        offset is given up once at most, so time is linear in the length.
        """
        path: list[int] = []
        position, size, dead = 0, len(word), set()
        token = self.longest_arc(word, 0)
        while position < size:
            end = position + self.lengths[token]
            if end not in dead and (not path or self.has_arc(path[-1], token)):
                path.append(token)
                position = end
                token = self.longest_arc(word, position)
                continue
            token = self.shorter[token]
            while token < 0:
                dead.add(position)
                token = path.pop()
                position -= self.lengths[token]
                token = self.shorter[token]
        return tuple(path)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; special strings get their own ids."""
        parts = self.segments(text)
        if len(parts) == 1:
            return list(chain.from_iterable(map(self.words.__getitem__, split_words(text))))
        ids: list[int] = []
        for i, part in enumerate(parts):
            ids += [self.specials[part]] if i % 2 else chain.from_iterable(map(self.words.__getitem__, split_words(part)))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs in order, as UTF-8 text."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def automaton_of(content: str) -> TokenAutomaton:
    """The automaton for a vocabulary, kept for the life of a Python worker."""
    return TokenAutomaton(content)


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``ids_col``, the ids of the whole text (null: of the empty text, no ids).

    ``vocabulary`` is the content of the vocabulary file. Begin, end and other
    added tokens are not put in; special strings inside a text get their id.
    A column that is already called ``ids_col`` is replaced, all others stay.
    Each task holds a batch of texts and a bounded cache of words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a file of fixed size

    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = automaton_of(shared.value)
        for batch in texts:
            found = [np.array(automaton.encode(text.as_py()), np.int32) for text in batch]
            ends = np.cumsum([0, *map(len, found)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return docs.withColumn(ids_col, F.arrow_udf(ids, T.ArrayType(T.IntegerType()))(text_or_empty(text_col)))


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with ``text_col``, the text that the ids stand for, special tokens included; null ids give the empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def texts(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = automaton_of(shared.value)
        for batch in ids:
            flat, ends = batch.values.to_numpy(), batch.offsets.to_pylist()
            yield pa.array([automaton.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())

    return encoded.withColumn(text_col, F.arrow_udf(texts, T.StringType())(F.coalesce(F.col(ids_col), F.array().cast("array<int>"))))
