"""Token counts by byte-pair merging on a heap and a linked list.

A word's symbols form a linked list. A heap holds the adjacent pairs that the
vocabulary can merge, and the pair of lowest rank is merged again and again.
The count is the number of bytes minus the number of merges; no token ids
are made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenseo.llm.tables import text_key, text_or_empty
from recenseo.llm.vocabulary import WordCache, parse_vocabulary, split_words


class TokenCounter:
    """Counts the tokens of whole texts for one vocabulary."""

    def __init__(self, content: str):
        vocabulary = parse_vocabulary(content)
        self.segments, self.byte_ids = vocabulary.segments, vocabulary.byte_ids
        # a pair is one number, and so is what becomes of it: rank, then the merged symbol
        self.pairs = {a << 20 | b: rank << 20 | c for rank, (a, b, c) in enumerate(vocabulary.merges)}
        self.words = WordCache(self.count_word)

    def count_word(self, word: bytes) -> int:
        """Number of bytes minus number of merges."""
        find, n = self.pairs.get, len(word)
        symbols = [self.byte_ids[b] for b in word]
        heap = [(found, i) for i in range(n - 1) if (found := find(symbols[i] << 20 | symbols[i + 1])) is not None]
        if not heap:
            return n
        heapify(heap)
        after, before, merges = [*range(1, n), -1], [*range(-1, n - 1)], 0
        while heap:
            best, i = heappop(heap)
            j = after[i]
            # the entry is stale if either symbol has changed since
            if j < 0 or symbols[i] < 0 or find(symbols[i] << 20 | symbols[j]) != best:
                continue
            symbols[i], symbols[j], merges = best & 0xFFFFF, -1, merges + 1
            k, h = after[j], before[i]
            after[i] = k
            if k >= 0:
                before[k] = i
                if (found := find(symbols[i] << 20 | symbols[k])) is not None:
                    heappush(heap, (found, i))
            if h >= 0 and (found := find(symbols[h] << 20 | symbols[i])) is not None:
                heappush(heap, (found, h))
        return n - merges

    def count(self, text: str) -> int:
        """Tokens of a text; each special string is one."""
        parts = self.segments(text)
        return len(parts) // 2 + sum(sum(map(self.words.__getitem__, split_words(part))) for part in parts[::2])


@lru_cache(maxsize=2)
def counter_of(content: str) -> TokenCounter:
    """The counter for a vocabulary, kept for the life of a Python worker."""
    return TokenCounter(content)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``text_key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``vocabulary`` is the content of the vocabulary file. Null counts as the
    empty text, which has no tokens. Repeated rows are counted each; an empty
    table gives an empty result; other columns are not read. There is no
    shuffle, and each task holds one batch of texts and a bounded word cache.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a file of fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(shared.value)
        for batch in batches:
            totals = pa.array([counter.count(text.as_py()) for text in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], totals], ["id", "text_key", "n_bytes", "n_tokens"])

    text, kind = text_or_empty(text_col), docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = narrow.mapInArrow(count, f"id {kind}, text_key long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "text_key", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
