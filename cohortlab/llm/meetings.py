"""Compare all members of a group with each other, however large the group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meetings(entries: DataFrame, keys: list[str], member: str, most: int) -> DataFrame:
    """`entries` dealt so that any two members of a group (equal `keys`) meet, at most 2 * `most` rows at once.

    Adds `a`, `b` and `second`; rows with equal keys, a and b meet.  Groups of up to `most`
    rows meet as they are (a = b).  Larger ones are cut into blocks by a hash of `member`, and
    every two blocks meet, as well as each with itself; of two blocks, `second` marks the latter.
    """
    crowded = entries.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > most)
    blocks = F.coalesce(F.ceil(F.col("_n") / most), F.lit(1))
    own = F.pmod(F.xxhash64(member), F.col("_blocks"))
    return (
        entries.join(crowded, keys, "left")
        .withColumn("_blocks", blocks)
        .withColumn("_own", own)
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_other"))
        .select(
            *entries.columns, F.least("_own", "_other").alias("a"), F.greatest("_own", "_other").alias("b"),
            (F.col("_own") > F.col("_other")).alias("second"),
        )
    )
