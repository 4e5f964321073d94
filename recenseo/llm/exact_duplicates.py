"""Exact duplicates by exchanging Golomb-coded fingerprints.

Every task sorts the fingerprints of its block of documents and sends each
owner (a range of the fingerprint space) one Golomb-coded message. Owners
answer with a bitmap of the fingerprints that more than one block sent. Only
suspects, documents with a marked fingerprint, are then shuffled and compared
by the SHA-256 digest of their whole normalised text; all others are known to
be unique and never move.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recenseo.llm.tables import PARTS, text_key, text_or_empty
from recenseo.sources.workspace import stored

FINGERPRINT_BITS = 48
BLOCK_ROWS = 1 << 16
#: Fingerprints that one owner compares, about.
OWNER_ROWS = 1 << 22


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct unsigned integers as Golomb-coded gaps with a power-of-two parameter.

    Quotients are unary in one bit stream and remainders have a fixed width in
    a second one, so both sides work on whole arrays.
    """
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    width = max(0, int(np.log2(max(1.0, 0.69 * float(gaps.mean()))))) if len(gaps) else 0
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = ((gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    head = np.packbits(unary).tobytes()
    return struct.pack("<IBI", len(gaps), width, len(head)) + head + np.packbits(rest).tobytes()


def golomb_decode(message: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` was given."""
    count, width, head = struct.unpack_from("<IBI", message)
    start = struct.calcsize("<IBI")
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(message, np.uint8, head, start)))[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(message, np.uint8, offset=start + head), count=count * width)
    rest = (bits.reshape(count, width).astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(width)) + rest, dtype=np.uint64)


def _block_rows(table: pa.Table, block: int, owners: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per document (its place in the message to its fingerprint's owner), and one per message."""
    digests = np.frombuffer(b"".join(table.column("digest").to_pylist()), np.uint8).reshape(-1, 32)
    prints = np.ascontiguousarray(digests[:, :8]).view(">u8").ravel().astype(np.uint64) >> np.uint64(64 - FINGERPRINT_BITS)
    distinct, place, copies = np.unique(prints, return_inverse=True, return_counts=True)
    owner = ((distinct >> np.uint64(FINGERPRINT_BITS - 32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int32)
    bounds = np.searchsorted(owner, np.arange(owners + 1))
    n, sent = len(prints), np.flatnonzero(np.diff(bounds))
    rows = {
        "block": pa.array(np.full(n, block), pa.int64()),
        "owner": pa.array(owner[place]),
        "place": pa.array((place - bounds[owner[place]]).astype(np.int32)),
        "repeated": pa.array(copies[place] > 1),
        "row": pa.array(np.arange(n, dtype=np.int64) + block * BLOCK_ROWS * 4),
        "message": pa.nulls(n, pa.binary()),
    }
    for name in ("id", "text_key", "digest"):
        rows[name] = table.column(name).combine_chunks()
    messages = {
        "block": pa.array(np.full(len(sent), block), pa.int64()),
        "owner": pa.array(sent.astype(np.int32)),
        "message": pa.array([golomb_encode(distinct[bounds[o] : bounds[o + 1]]) for o in sent], pa.binary()),
    }
    for part, size in ((rows, n), (messages, len(sent))):
        columns = [part[f.name].cast(f.type) if f.name in part else pa.nulls(size, f.type) for f in schema]
        yield from pa.Table.from_arrays(columns, schema=schema).to_batches()


def _reply(messages: pd.DataFrame) -> pd.DataFrame:
    """For each message, a bitmap of its fingerprints that another block sent too."""
    parts = [golomb_decode(m) for m in messages["message"]]
    _, place, copies = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    marked = np.split(copies[place] > 1, np.cumsum([len(p) for p in parts])[:-1])
    return pd.DataFrame({"block": messages["block"], "owner": messages["owner"], "bitmap": [np.packbits(m).tobytes() for m in marked]})


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when identical after each run of ASCII white space became
    one space; null counts as empty. The row with the smallest id stays (ids
    that are null come last; of rows that repeat an id, one stays). Returns
    ``id_col``, ``text_key`` (see ``tables.rows_by_key``), ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``. An empty table gives an
    empty result; other columns of ``docs`` are not read.
    """
    # single blanks stay as they are, so only other runs are replaced
    normalised = F.regexp_replace(text_or_empty(text_col), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    narrow = docs.select(
        F.col(id_col).alias("id"), text_key(text_col).alias("text_key"), F.unhex(F.sha2(normalised.cast("binary"), 256)).alias("digest")
    )
    owners = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.count() // OWNER_ROWS, 1)
    fields = [("block", T.LongType()), ("owner", T.IntegerType()), ("place", T.IntegerType()), ("repeated", T.BooleanType()), ("row", T.LongType()),
              ("message", T.BinaryType()), ("id", docs.schema[id_col].dataType), ("text_key", T.LongType()), ("digest", T.BinaryType())]
    schema = T.StructType([T.StructField(*f) for f in fields])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, number, pending, rows = to_arrow_schema(schema), TaskContext.get().partitionId() << 20, [], 0
        for batch in batches:
            pending.append(batch)
            rows += batch.num_rows
            if rows >= BLOCK_ROWS:
                yield from _block_rows(pa.Table.from_batches(pending), number, owners, arrow)
                number, pending, rows = number + 1, [], 0
        if rows:
            yield from _block_rows(pa.Table.from_batches(pending), number, owners, arrow)

    sent = stored(narrow.mapInArrow(blocks, schema), "fingerprints")
    replies = sent.where(F.col("message").isNotNull()).select("block", "owner", "message").groupBy("owner").applyInPandas(_reply, "block long, owner int, bitmap binary")
    byte = F.conv(F.hex(F.expr("substring(bitmap, place div 8 + 1, 1)")), 16, 10).cast("int")
    marked = F.expr("7 - place % 8")
    rows = (
        sent.where(F.col("message").isNull())
        .join(replies, ["block", "owner"])
        .select("id", "text_key", "digest", "row", (F.col("repeated") | (F.getbit(byte, marked) == 1)).alias("suspect"))
    )
    rows = stored(rows, "suspects")
    # a group's rows are dealt over parts, so that no task gets a large group whole
    suspects, alone = rows.where("suspect").withColumn("part", (F.col("row") % PARTS).cast("int")), rows.where("not suspect")
    parts = suspects.groupBy("digest", "part").agg(F.count("*").alias("rows"), F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    groups = parts.groupBy("digest").agg(F.sum("rows").alias("group_size"), F.min("first").alias("first"), F.collect_list("part").alias("parts"))
    groups = groups.select("digest", "group_size", "first", F.explode("parts").alias("part"))
    grouped = suspects.join(groups, ["digest", "part"]).select(
        "id", "text_key", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "digest"
    )
    single = alone.select("id", "text_key", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    return grouped.unionByName(single).select(
        F.col("id").alias(id_col), "text_key", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
