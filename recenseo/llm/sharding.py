"""Sharding through fixed virtual slots.

Records hash into a fixed number of slots. Bytes are summed per slot, and a
small versioned table maps slots to shards. Rebalancing edits that table: it
moves slots, never single records, so a change of the map says exactly which
data has to move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recenseo.llm.tables import text_or_empty
from recenseo.sources.workspace import stored

SLOTS = 8192


def virtual_slot(id_col: str, text_col: str, slots: int = SLOTS) -> Column:
    """Slot of a record; the text is part of the hash so that one id on very many rows doesn't fill one slot."""
    return F.pmod(F.xxhash64(F.col(id_col), text_or_empty(text_col)), F.lit(slots)).cast("int")


def first_map(shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Version 1 of a slot map: slots dealt to shards in turn."""
    return {slot: slot % shards for slot in range(slots)}


def rebalance(slot_map: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The next version of ``slot_map``, with shard sizes as near equal as whole slots allow.

    Takes slots out of shards above the mean, largest first, then gives each to
    the smallest shard; at the end, single small slots move from the fullest to
    the emptiest shard while that narrows the gap. Slots of shards that no
    longer exist are dealt anew.
    """
    target = sum(sizes.values()) / shards
    new, load, free = dict(slot_map), [0] * shards, []
    for slot in sorted(slot_map, key=lambda s: (-sizes.get(s, 0), s)):
        size, shard = sizes.get(slot, 0), slot_map[slot]
        if shard < shards and load[shard] + size <= target:
            load[shard] += size
        else:
            free.append(slot)
    heap = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(heap)
    for slot in free:
        size, shard = heap[0]
        new[slot] = shard
        heapq.heapreplace(heap, (size + sizes.get(slot, 0), shard))
    load = [0] * shards
    members: list[list[int]] = [[] for _ in range(shards)]
    for slot, shard in new.items():
        load[shard] += sizes.get(slot, 0)
        if sizes.get(slot, 0):
            members[shard].append(slot)
    for _ in range(len(new)):
        full, empty = load.index(max(load)), load.index(min(load))
        gap = load[full] - load[empty]
        slot = min(members[full], key=lambda s: abs(2 * sizes[s] - gap), default=None)
        if slot is None or sizes[slot] >= gap:
            break
        members[full].remove(slot)
        members[empty].append(slot)
        new[slot], load[full], load[empty] = empty, load[full] - sizes[slot], load[empty] + sizes[slot]
    return new


def shard_by_bytes(
    docs: DataFrame, shards: int = 8, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text", slot_map: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(records with their shard, the stored slot map with its new version).

    Pass the ``slot_map`` of an earlier call, read from wherever it is kept, to
    edit it: its last version is rebalanced for the sizes and the number of
    shards of now, so most records stay where they are, and the result has
    all earlier versions too. ``slots`` is then that of the map. Without one, slots
    are dealt in turn as version 1, and version 2 is rebalanced.

    Sizes are the UTF-8 bytes of the text (null: none) plus 1. Records carry
    ``id_col``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and
    ``position``, a gapless number from 0 inside the shard. Repeated rows are
    sharded like any others; null ids and texts are allowed; an empty table
    gives no records and a map that nothing has moved in. The only data that passes the
    driver are the sizes of the ``slots`` slots, a fixed number.
    """
    spark = docs.sparkSession
    if slot_map is None:
        before, last = first_map(shards, slots), 1
    else:
        last = slot_map.agg(F.max("version")).first()[0]
        before = {r.virtual_slot: r.shard for r in slot_map.where(F.col("version") == last).collect()}  # a row per slot, a fixed number
        slots = len(before)
    text = text_or_empty(text_col)
    # narrow and stored, so that row numbers within a slot come from fixed rows and texts are read once
    records = stored(
        docs.select(
            F.col(id_col), (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            virtual_slot(id_col, text_col, slots).alias("virtual_slot"),
        ),
        "records",
    )
    totals = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    sizes, rows = {r.virtual_slot: r.bytes for r in totals}, {r.virtual_slot: r.rows for r in totals}
    entries, begin = [], [0] * shards
    for slot, shard in rebalance(before, sizes, shards).items():
        entries.append((last + 1, slot, shard, sizes.get(slot, 0), begin[shard]))
        begin[shard] += rows.get(slot, 0)
    columns = "version int, virtual_slot int, shard int, bytes long, first_position long"
    if slot_map is None:
        slot_map = spark.createDataFrame([(last, slot, shard, sizes.get(slot, 0), None) for slot, shard in before.items()], columns)
    slot_map = stored(slot_map.unionByName(spark.createDataFrame(entries, columns)), "slot-map")
    in_slot = Window.partitionBy("virtual_slot").orderBy(id_col, "text_crc32")
    current = slot_map.where(F.col("version") == last + 1).select("virtual_slot", "shard", "first_position")
    placed = (
        records.withColumn("in_slot", F.row_number().over(in_slot) - 1)
        .join(F.broadcast(current), "virtual_slot")  # a row per slot, a fixed number
        .select(id_col, "size", "text_crc32", "shard", (F.col("first_position") + F.col("in_slot")).alias("position"), "virtual_slot")
    )
    return placed, slot_map
