"""Secret scan: known credential formats, and strings too random to be language.

Three formats are found by pattern. Beyond them, every long run of key characters is a candidate: a window
slides over it, the character counts are updated for the one character that enters and the one that leaves,
and the run is reported if some window's Shannon entropy reaches the threshold of its character class. Hex keys
have little entropy for mixed text, so one that stands behind a name or path in its run is also judged alone.
Runs on the allow list (identifiers that look random but open nothing) are not reported.

Everything is a column expression, so a scan needs no shuffle and no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from districtflow.llm.common import text_or_empty

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
# A run of hex digits is taken whole, so asking for 32 in the pattern equals dropping shorter runs afterwards.
HEX_RUN = r"[0-9a-f]{32,}"

KEY_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 24
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}+"
HEX_PART = rf"(?<![A-Za-z0-9])[0-9A-Fa-f]{{{WINDOW},}}+(?![A-Za-z0-9])"
#: Least entropy in bits of some window, by character class of the whole run or part.
THRESHOLDS = {"hex": (r"^[0-9A-Fa-f]+$", 2.9), "key": (r"^[A-Za-z0-9+/_=-]+$", 3.9)}
#: Runs that need no report: without digits or without letters, UUIDs, and paths or slugs of plain words and numbers.
#: A slug is told by what it lacks, as Java's regular expressions run out of stack on long runs of repeated groups.
ALLOWED = (r"^[^0-9]+$", r"^[^A-Za-z]+$", r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
           r"^(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]|\+))")
KINDS = ("assign", "access", "hex", "entropy")


def _spans(kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Spans of the non-overlapping matches whose ``group`` has ``least`` characters, with that group's text."""
    regex = F.lit(pattern)
    found = F.regexp_extract_all("_text", regex, F.lit(0))
    gaps = F.split("_text", pattern, -1)
    pieces = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("match"),
                          F.regexp_extract_all("_text", regex, F.lit(group)).alias("value"))
    kind_of_span = "struct<start:int,rank:int,end:int,value:string>"
    empty = F.array().cast(f"array<{kind_of_span}>")

    def add(seen, piece):
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), piece["value"].alias("value"))
        spans = F.when(F.length(piece["value"]) >= least, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(F.col("_text").rlike(pattern), F.aggregate(pieces, start, add, lambda seen: seen["spans"])).otherwise(empty)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy in bits over all windows of a string of key characters; 0 if it is shorter.

    The entropy of a window with counts ``n`` is ``log2(window) - sum(n log2 n) / window``. Moving on by one
    character changes two counts, so the sum is corrected by their terms alone.
    """
    def term(n):
        return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.position(c, F.lit(KEY_CHARS)))
    left = F.slice(F.concat(F.array_repeat(F.lit(0), window), codes), F.lit(1), F.size(codes))
    moves = F.zip_with(codes, left, lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves")))

    def slide(state, move):
        counts, enters, leaves = state["counts"], move["enters"], move["leaves"]
        before = F.when(leaves > 0, F.element_at(counts, F.greatest(leaves, F.lit(1)))).otherwise(0)
        removed = state["weight"] - F.when(before > 0, term(before) - term(before - 1)).otherwise(0.0)
        there = F.element_at(counts, enters) - (enters == leaves).cast("int")
        weight = removed - term(there) + term(there + 1)
        n = state["n"] + 1
        changed = F.transform(counts, lambda x, k: x + (k + 1 == enters).cast("int") - (k + 1 == leaves).cast("int"))
        best = F.when(n >= window, F.greatest(state["best"], F.log2(F.lit(float(window))) - weight / window)).otherwise(state["best"])
        return F.struct(changed.alias("counts"), weight.alias("weight"), best.alias("best"), n.alias("n"))

    start = F.struct(F.array_repeat(F.lit(0), len(KEY_CHARS)).alias("counts"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("best"), F.lit(0).alias("n"))
    return F.aggregate(moves, start, slide, lambda state: state["best"])


def _too_random(value: Column) -> Column:
    """Whether a run reaches the threshold of the first character class that it belongs to."""
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(THRESHOLDS.values()):
        least = F.when(value.rlike(pattern), F.lit(bits)).otherwise(least)
    return window_entropy(value) >= least


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add ``base`` and ``found``, arrays of spans (start, rank, end, value) ordered by start and kind.

    ``base`` has the known formats; ``found`` adds random-looking runs that overlap none of them and match no
    ``allowed`` pattern. Offsets count code points, the end is exclusive, ``rank`` is the kind's place in
    ``KINDS``. A null or empty text has no spans; texts and runs may have any length. All rows and columns of ``docs``
    stay, but for own columns named ``base`` and ``found``, which are replaced.
    """
    def suppressed(value):
        hits = [value.rlike(pattern) for pattern in allowed]
        return F.exists(F.array(*hits), lambda hit: hit) if hits else F.lit(False)

    base = F.array_sort(F.concat(_spans("assign", ASSIGNED, 2, 8), _spans("access", ACCESS_KEY, 0, 16), _spans("hex", HEX_RUN)))
    scanned = (docs.withColumn("_text", text_or_empty(text_col)).withColumn("base", base)
               .withColumn("_runs", _spans("entropy", CANDIDATE)))
    open_runs = F.filter("_runs", lambda run: ~F.exists("base", lambda b: (b["start"] < run["end"]) & (run["start"] < b["end"])))

    def candidates(run):
        parts = F.filter(F.regexp_extract_all(run["value"], F.lit(HEX_PART), F.lit(0)), lambda part: (part != run["value"]) & ~suppressed(part))
        return F.concat(F.array(run["value"]), parts)

    random = F.filter(F.filter(open_runs, lambda run: ~suppressed(run["value"])), lambda run: F.exists(candidates(run), _too_random))
    return scanned.withColumn("found", F.array_sort(F.concat("base", random))).drop("_text", "_runs")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == KINDS.index(kind))).cast("long")
