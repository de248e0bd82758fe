"""Placing documents in shards through a fixed set of virtual slots and a versioned map from slots to shards."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .storage import saved

#: Virtual slots; the number never changes, whatever the number of shards.
SLOTS = 4096
#: Rebalancing stops once no shard is over the mean by more than this share of it.
TOLERANCE = 0.001


def edited_map(current: dict[int, int], sizes: dict[int, int], n_shards: int) -> dict[int, int]:
    """Put each slot in one of ``n_shards`` shards, near equal in bytes, moving few slots of the ``current`` map.

    Slots without a shard, or with one that no longer exists, go to the lightest shard, largest first. Then the
    heaviest shard gives slots to the lightest as long as that brings the two closer.
    """
    held: list[dict[int, int]] = [{} for _ in range(n_shards)]
    for slot, shard in current.items():
        if shard < n_shards:
            held[shard][slot] = sizes.get(slot, 0)
    loads = [(sum(own.values()), shard) for shard, own in enumerate(held)]
    heapq.heapify(loads)
    homeless = [s for s in range(SLOTS) if current.get(s, n_shards) >= n_shards]
    for slot in sorted(homeless, key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = loads[0]
        held[shard][slot] = sizes.get(slot, 0)
        heapq.heapreplace(loads, (load + sizes.get(slot, 0), shard))
    total = {shard: load for load, shard in loads}
    mean = sum(total.values()) / n_shards
    while True:
        heavy, light = max(total, key=total.get), min(total, key=total.get)
        gap = total[heavy] - total[light]
        movable = [(size, slot) for slot, size in held[heavy].items() if 0 < size < gap]
        if total[heavy] <= mean * (1 + TOLERANCE) or not movable:
            return {slot: shard for shard, own in enumerate(held) for slot in own}
        size, slot = min(movable, key=lambda m: (abs(m[0] - gap / 2), m[1]))
        held[light][slot] = held[heavy].pop(slot)
        total[heavy], total[light] = total[heavy] - size, total[light] + size


def map_table(spark: SparkSession, mapping: dict[int, int], version: int) -> DataFrame:
    """The map as a table of ``version``, ``slot`` and ``shard``, to be appended to the stored versions."""
    rows = [(version, slot, shard) for slot, shard in sorted(mapping.items())]
    return spark.createDataFrame(rows, "version int, slot int, shard int")


def latest_map(maps: DataFrame) -> tuple[int, dict[int, int]]:
    """The newest version in a table of maps; version 0 and no slots if the table is empty."""
    newest = maps.agg(F.max("version")).first()[0]
    rows = maps.where(F.col("version") == (newest or 0)).select("slot", "shard").limit(SLOTS).collect()
    return newest or 0, {r.slot: r.shard for r in rows}


def shard_documents(documents: DataFrame, n_shards: int, maps: DataFrame | None = None, id_column: str = "doc_id",
                    text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Place every document in a shard so that the shards hold near equal bytes.

    The id and the text's checksum hash a document into one of ``SLOTS`` slots. The bytes of each slot decide how the
    newest version in ``maps`` is edited, or how a first map is made. Only that small map passes through the driver.

    Returns the placements, with the id column, ``size`` (UTF-8 bytes of the text and one for its end),
    ``text_crc32``, ``virtual_slot``, ``shard`` and ``position`` (gapless from 0 in each shard), and the next version
    of the map. A null text counts as empty, null ids are hashed like others, repeated rows are placed one by one, and
    other columns are ignored. No documents give no placements and a map that spreads the slots evenly.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    rows = saved(documents.select(
        F.col(f"`{id_column}`").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
        .withColumn("virtual_slot", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(SLOTS)).cast("int")), "sized-documents")
    slots = rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    version, current = latest_map(maps) if maps is not None else (0, {})
    mapping = edited_map(current, {r.virtual_slot: r["size"] for r in slots}, n_shards)
    counts, before, table = {r.virtual_slot: r.rows for r in slots}, [0] * n_shards, []
    for slot, shard in sorted(mapping.items()):
        table.append((slot, shard, before[shard]))
        before[shard] += counts.get(slot, 0)
    spark = documents.sparkSession
    places = spark.createDataFrame(table, "virtual_slot int, shard int, before long")
    inside = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32", "size")
    placed = (rows.withColumn("inside", F.row_number().over(inside)).join(F.broadcast(places), "virtual_slot")
              .select(F.col("id").alias(id_column), "size", "text_crc32", "virtual_slot", "shard",
                      (F.col("before") + F.col("inside") - 1).alias("position")))
    return placed, map_table(spark, mapping, version + 1)
