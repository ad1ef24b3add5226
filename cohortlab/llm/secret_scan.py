r"""Find credentials in texts: known forms by pattern, unknown ones by their entropy.

Patterns find assignments ("password: ..."), cloud access keys and long
hexadecimal strings.  Keys of no known form are found by randomness: every
candidate, a run of key characters, is read with a sliding window whose
character counts, and with them its Shannon entropy, are updated for the
character that enters and the one that leaves.  Hexadecimal and mixed strings
have thresholds of their own.  An allow-list keeps file paths, UUIDs, plain
words and placeholders out.

Everything is a column expression over one scan; nothing is shuffled.
Positions count code points; a span's end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy_hex", "entropy_mixed")

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_MIN_VALUE = 6
# Runs of one character class are longest from their first character on, so the least length can be in the pattern.
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"

CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Least bits per character of the most random window; 20 characters reach 4.32 at most, 16 symbols 4.0.
HEX_ENTROPY = 3.0
MIXED_ENTROPY = 3.7
#: Candidates that are no secrets: words without digits or without letters, UUIDs, paths, placeholders.
ALLOWED = (
    r"^[^0-9]*$|^[^A-Za-z]*$"
    r"|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
    r"|^/?([a-z0-9_.-]{1,15}/){2,}[a-z0-9_.-]*$"
    r"|(?i:example|placeholder|xxxx|your[-_])"
)

_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _running(values: Column, step, none: int) -> Column:
    """`step` of all values up to each one, where `none` changes nothing.

    Every round combines each result with the one twice as far back as before, so n values
    take log n rounds and no array grows.
    """
    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + F.lit(1.0))).cast("int"))

    def double(state: Column, k: Column) -> Column:
        back = F.slice(F.concat(F.array_repeat(F.lit(none), F.pow(F.lit(2), k).cast("int")), state), F.lit(1), F.size(state))
        return F.zip_with(state, back, lambda a, b: step(a, b))

    return F.aggregate(rounds, values, double)


def _spans(kind: Column, found: Column, gaps: Column, kept: Column) -> Column:
    """Spans of the matches `found`, which stand between the texts `gaps`; `kept` says which count."""
    lengths = F.transform(found, F.length)
    ends = _running(F.zip_with(lengths, F.slice(gaps, F.lit(1), F.size(found)), lambda n, gap: n + F.length(gap)), lambda a, b: a + b, 0)
    all_spans = F.arrays_zip(ends.alias("end"), lengths.alias("n"), kind.alias("kind"), kept.alias("kept"))
    spans = F.transform(
        F.filter(all_spans, lambda s: s["kept"]),
        lambda s: F.struct((s["end"] - s["n"]).alias("start"), s["kind"].alias("kind"), s["end"].alias("end")),
    )
    return F.when(F.size(found) == 0, F.array().cast(_SPAN)).otherwise(spans)


def _apart(spans: Column, taken: Column) -> Column:
    """Those of `spans` that overlap none of `taken`.

    In order of their starts, a span overlaps an earlier one if one of these ends after it
    begins, and a later one if the next begins before it ends.
    """
    far = (1 << 31) - 1

    def marked(array: Column, own: bool) -> Column:
        return F.transform(array, lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s["end"].alias("end"), s["kind"].alias("kind")))

    ordered = F.array_sort(F.concat(marked(taken, False), marked(spans, True)))
    latest_end = _running(F.transform(ordered, lambda s: F.when(s["own"], -1).otherwise(s["end"])), F.greatest, -1)
    starts = F.transform(F.reverse(ordered), lambda s: F.when(s["own"], far).otherwise(s["start"]))
    next_start = F.reverse(_running(starts, F.least, far))
    placed = F.arrays_zip(ordered.alias("s"), latest_end.alias("latest_end"), next_start.alias("next_start"))
    free = F.filter(placed, lambda p: p["s"]["own"] & (p["latest_end"] <= p["s"]["start"]) & (p["next_start"] >= p["s"]["end"]))
    kept = F.transform(free, lambda p: F.struct(p["s"]["start"].alias("start"), p["s"]["kind"].alias("kind"), p["s"]["end"].alias("end")))
    return F.when((F.size(spans) == 0) | (F.size(taken) == 0), spans).otherwise(kept)


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """Bits per character of the most random `window` characters of `text` (0 if it is shorter).

    Characters that no candidate has count as one further symbol.
    """

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))

    def slide(state: Column, step: Column) -> Column:
        grown, shrunk = F.get(state["counts"], step["enters"]), F.get(state["counts"], step["leaves"])
        counts = F.transform(
            state["counts"],
            lambda count, k: count + (k == step["enters"]).cast("int") - (k == step["leaves"]).cast("int"),
        )
        change = F.when(step["enters"] == step["leaves"], F.lit(0.0)).otherwise(
            weight(grown + 1) - weight(grown) + F.coalesce(weight(shrunk - 1) - weight(shrunk), F.lit(0.0))
        )
        total = state["total"] + change
        bits = F.when(step["full"], F.log2(F.lit(float(window))) - total / window).otherwise(F.lit(0.0))
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["best"], bits).alias("best"))

    start = F.struct(
        F.array_repeat(F.lit(0), len(SYMBOLS) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best")
    )
    # the text is taken apart once; the characters that leave are those that enter, `window` places on
    enters = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(SYMBOLS), c))
    leaves = F.slice(F.concat(F.array_repeat(F.lit(-1), window), enters), F.lit(1), F.length(text))
    full = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: i >= window)
    moves = F.arrays_zip(enters.alias("enters"), leaves.alias("leaves"), full.alias("full"))
    return F.when(F.length(text) < window, F.lit(0.0)).otherwise(F.aggregate(moves, start, slide, lambda s: s["best"]))


def _entropy_kind(candidate: Column) -> Column:
    """Index in KINDS of a random-looking candidate, null for any other."""
    is_hex = candidate.rlike("^[0-9a-fA-F]+$")
    least = F.when(is_hex, HEX_ENTROPY).otherwise(MIXED_ENTROPY)
    kind = F.when(is_hex, KINDS.index("entropy_hex")).otherwise(KINDS.index("entropy_mixed"))
    return F.when(~candidate.rlike(ALLOWED) & (window_entropy(candidate) >= least), kind)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    The counts and the digest cover the spans found by pattern; `spans` lists
    these and the random strings that overlap none of them, as kind:start:end.
    A null text has no secrets.  Other columns of `docs` are not used.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # The patterns run where they can match: an assignment needs its sign, and
    # every access key or hexadecimal string stands inside a candidate.
    sources = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.when((F.contains("text", F.lit(":")) | F.contains("text", F.lit("="))) & F.col("text").rlike(ASSIGN), F.col("text"))
        .otherwise("").alias("signed"),
        F.when(F.col("text").rlike(CANDIDATE), F.col("text")).otherwise("").alias("keyed"),
    )
    patterns = {"assign": ("signed", ASSIGN), "access": ("keyed", ACCESS), "hex": ("keyed", HEX), "candidate": ("keyed", CANDIDATE)}
    found = sources.select(
        "doc_id",
        *[F.regexp_extract_all(source, F.lit(p), F.lit(0)).alias(k) for k, (source, p) in patterns.items()],
        F.regexp_extract_all("signed", F.lit(ASSIGN), F.lit(1)).alias("assign_value"),
        *[F.split(source, p).alias(f"{k}_gaps") for k, (source, p) in patterns.items()],
    )

    def fixed(name: str, kept: Column) -> Column:
        kind = F.transform(name, lambda _: F.lit(KINDS.index(name)))
        return _spans(kind, F.col(name), F.col(f"{name}_gaps"), kept)

    def every(name: str) -> Column:
        return F.transform(name, lambda _: F.lit(True))

    placed = found.withColumn("random", F.transform("candidate", _entropy_kind)).select(
        "doc_id",
        fixed("assign", F.transform("assign_value", lambda v: F.length(v) >= ASSIGN_MIN_VALUE)).alias("assign"),
        fixed("access", every("access")).alias("access"),
        fixed("hex", every("hex")).alias("hex"),
        _spans(F.col("random"), F.col("candidate"), F.col("candidate_gaps"), F.transform("random", F.isnotnull)).alias("random"),
    )
    base = F.concat("assign", "access", "hex")
    return placed.withColumn("base", base).select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", _apart(F.col("random"), F.col("base")))).alias("spans"),
    )
