"""Ordered scans within groups that stay parallel when one group is huge.

Several steps need "the previous/next row of the same key" or a running
total: the next encounter of a person, the latest observation at or before a
discharge, the first diagnosis at or after an admission, cumulative counts
along a ROC curve.

A person's encounters fit a plain window.  Where one key can hold much of a
table (events of one patient, scores of one model), the caller gives a
`period`, a coarse step of the order such as the calendar quarter.  Then

1. each (key, period) is scanned with a window of its own;
2. each is reduced to one carry row (its last non-null value or its total);
3. the carries of earlier periods are combined per key and joined back.

Periods depend on the data alone, so there is one path for every size, and
nothing is counted, collected or checkpointed beforehand.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PERIOD = "_scan_period"


@dataclass(frozen=True)
class By:
    """One ordering key: a column, its direction and where NULLs go."""

    col: str
    ascending: bool = True
    nulls_first: bool | None = None

    def sort(self) -> Column:
        c = F.col(self.col)
        nulls_first = self.ascending if self.nulls_first is None else self.nulls_first
        if self.ascending:
            return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()

    def reversed(self) -> "By":
        nulls_first = self.ascending if self.nulls_first is None else self.nulls_first
        return By(self.col, not self.ascending, not nulls_first)


def _frame(inclusive: bool):
    return (Window.unboundedPreceding, Window.currentRow if inclusive else -1)


def _with_carry(rows: DataFrame, totals: DataFrame, keys: list[str], order: list[By], carries: dict[str, Column]) -> DataFrame:
    """`rows` with `carries`, aggregates of `totals` over the earlier periods of the same key."""
    earlier = By(_PERIOD, order[0].ascending, order[0].nulls_first)
    w = Window.partitionBy(*keys).orderBy(earlier.sort()).rowsBetween(*_frame(False))
    on = [*keys, _PERIOD]
    carry = totals.select(
        *[F.col(k).alias(f"_scan_k{i}") for i, k in enumerate(on)], *[c.over(w).alias(name) for name, c in carries.items()]
    )
    same = F.lit(True)
    for i, k in enumerate(on):
        same = same & F.col(k).eqNullSafe(F.col(f"_scan_k{i}"))
    return rows.join(carry, same, "left")


def carry_last(
    df: DataFrame,
    keys: list[str],
    order: list[By],
    value: Column,
    out: str,
    inclusive: bool = True,
    period: Column | None = None,
) -> DataFrame:
    """Add column `out`: the last non-NULL `value` among the rows of the same
    `keys` that come before this row in `order` (this row included when
    `inclusive`).  Rows of equal order are scanned in an unspecified order, so
    callers make `order` total where it matters.  `period` must not decrease
    with the first column of `order`, and is NULL where that is.
    """
    sort = [o.sort() for o in order]
    if period is None:
        w = Window.partitionBy(*keys).orderBy(*sort).rowsBetween(*_frame(inclusive))
        return df.withColumn(out, F.last(value, ignorenulls=True).over(w))
    w = Window.partitionBy(*keys, _PERIOD).orderBy(*sort)
    last = F.last("_scan_v", ignorenulls=True)
    local = df.withColumns({"_scan_v": value, _PERIOD: period}).withColumns(
        {
            "_scan_incl": last.over(w.rowsBetween(*_frame(True))),
            "_scan_excl": last.over(w.rowsBetween(*_frame(False))),
            "_scan_rn": F.row_number().over(w),
        }
    )
    tails = local.groupBy(*keys, _PERIOD).agg(F.max_by("_scan_incl", "_scan_rn").alias("_scan_tail"))
    joined = _with_carry(local, tails, keys, order, {"_scan_in": F.last("_scan_tail", ignorenulls=True)})
    own = F.col("_scan_incl" if inclusive else "_scan_excl")
    return joined.select(*df.columns, F.coalesce(own, F.col("_scan_in")).alias(out))


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[By],
    values: dict[str, Column],
    inclusive: bool = True,
    period: Column | None = None,
) -> DataFrame:
    """Add one column per entry of `values`: the sum of that expression over
    the rows of the same `keys` before this row in `order` (this row included
    when `inclusive`).  NULL terms count as 0.  `period` as in `carry_last`.
    """
    sort = [o.sort() for o in order]
    if period is None:
        w = Window.partitionBy(*keys).orderBy(*sort).rowsBetween(*_frame(inclusive))
        return df.withColumns({name: F.coalesce(F.sum(c).over(w), F.lit(0)) for name, c in values.items()})
    terms = {f"_scan_v{i}": c for i, c in enumerate(values.values())}
    rows = df.withColumns({**terms, _PERIOD: period})
    w = Window.partitionBy(*keys, _PERIOD).orderBy(*sort).rowsBetween(*_frame(inclusive))
    local = rows.withColumns({f"_scan_l{i}": F.sum(t).over(w) for i, t in enumerate(terms)})
    totals = rows.groupBy(*keys, _PERIOD).agg(*[F.sum(t).alias(t) for t in terms])
    joined = _with_carry(local, totals, keys, order, {f"_scan_c{i}": F.sum(t) for i, t in enumerate(terms)})
    return joined.select(
        *df.columns,
        *[
            (F.coalesce(f"_scan_l{i}", F.lit(0)) + F.coalesce(f"_scan_c{i}", F.lit(0))).alias(name)
            for i, name in enumerate(values)
        ],
    )


def next_row(
    df: DataFrame,
    keys: list[str],
    order: list[By],
    cols: dict[str, str],
) -> DataFrame:
    """Add the columns of the next row of the same `keys` in `order`
    (`cols` maps new name -> source column); NULL for the last row.
    Assumes `order` is unique within a key.
    """
    packed = F.struct(*[F.col(src).alias(dst) for dst, src in cols.items()])
    scanned = carry_last(
        df, keys, [o.reversed() for o in order], packed, "_scan_next", inclusive=False
    )
    return scanned.select(*df.columns, *[F.col("_scan_next")[dst].alias(dst) for dst in cols])


def first_event_at_or_after(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: str,
    event_time: str,
    out: str,
) -> DataFrame:
    """For every probe row, the earliest `event_time` of `events` with the same
    `key` that is at or after the probe's `probe_time` (NULL if none).

    An as-of lookup written as one ordered scan over the union of both sides:
    no pair of rows is ever formed, so a key with many probes and many events
    costs linear time.
    """
    p = probes.select(
        F.col(key).alias("_k"), F.col(probe_time).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(events.schema[event_time].dataType).alias("_ev"),
        F.struct(*[F.col(c) for c in probes.columns]).alias("_probe"),
    )
    e = events.select(
        F.col(key).alias("_k"), F.col(event_time).alias("_t"), F.lit(0).alias("_kind"),
        F.col(event_time).alias("_ev"), F.lit(None).cast(p.schema["_probe"].dataType).alias("_probe"),
    ).where(F.col("_t").isNotNull())
    u = p.unionByName(e)
    # scan from late to early; at equal time the event comes first so it counts
    scanned = carry_last(
        u, ["_k"], [By("_t", ascending=False, nulls_first=True), By("_kind")], F.col("_ev"), out,
        inclusive=True, period=F.date_trunc("quarter", "_t"),
    )
    return scanned.where(F.col("_kind") == 1).select("_probe.*", out)


def latest_at_or_before(
    probes: DataFrame, events: DataFrame, key: str, probe_time: str, event_time: str, value: str, out: str
) -> DataFrame:
    """For every probe row, `value` of the latest row of `events` with the same `key` at or before
    the probe's time (NULL if none).  Events of one key have different times.

    As in `first_event_at_or_after`, one ordered scan over both sides, so no pair of rows is formed.
    """
    p = probes.select(
        F.col(key).alias("_k"), F.col(probe_time).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(events.schema[value].dataType).alias("_ev"),
        F.struct(*[F.col(c) for c in probes.columns]).alias("_probe"),
    )
    e = events.select(
        F.col(key).alias("_k"), F.col(event_time).alias("_t"), F.lit(0).alias("_kind"),
        F.col(value).alias("_ev"), F.lit(None).cast(p.schema["_probe"].dataType).alias("_probe"),
    ).where(F.col("_t").isNotNull())
    scanned = carry_last(
        p.unionByName(e), ["_k"], [By("_t"), By("_kind")], F.col("_ev"), out, period=F.date_trunc("quarter", "_t")
    )
    return scanned.where(F.col("_kind") == 1).select("_probe.*", out)
