"""Assign documents to training shards by jump consistent hashing.

A document's shard depends on its id and on the number of shards alone, without
a ring table.  For each id a fixed pseudo-random sequence gives the shard
counts at which it jumps to the newest shard; its shard is the last jump below
the current count.  Appending a shard therefore moves only the documents that
jump into it, 1 / (n + 1) of all.

Within a shard every document has a slot, 0, 1, 2, ... without gaps.  Slots are
numbered in parts (a hash of the row), so that no task sorts a whole shard; the
few part sizes give each part its first slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 16
PARTS_PER_SHARD = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of `key` among `shards`; a null key has a shard like any other value."""

    def jump(state: Column, step: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(1 << 53))
        landed = F.floor(F.least((state["next"] + 1) / share, F.lit(float(shards)))).cast("int")
        return F.when(
            state["next"] < shards, F.struct(state["next"].alias("shard"), landed.alias("next"))
        ).otherwise(state)

    start = F.struct(F.lit(0).alias("shard"), F.lit(0).alias("next"))
    # each jump goes at least one shard further, so `shards` steps always suffice
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["shard"])


def assign_shards(docs: DataFrame, shards: int = SHARDS, parts: int = PARTS_PER_SHARD) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    `size` is the text's UTF-8 bytes plus 1 (null text: 1, checksum of an empty
    text); `law` is always "key"; `grown_shard` is the shard after appending one
    more.  Rows with the same id, null ids included, share a shard; repeated rows
    get slots of their own.  Other columns of `docs` are not used.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    ).select(
        "*",
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(parts)).cast("int").alias("part"),
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        rows.groupBy("shard", "part")
        .agg(F.count("*").alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    )
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    # at most shards * parts rows, whatever the size of `docs`
    return (
        rows.withColumn("place", F.row_number().over(inside) - 1)
        .join(F.broadcast(firsts), ["shard", "part"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("first_slot") + F.col("place")).cast("long").alias("slot"),
            "grown_shard",
        )
    )
