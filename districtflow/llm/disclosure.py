"""Personal data, and the words around it that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. Removing them isn't enough if a
word near them identifies the same person: whoever reads the word can look the rest up. How much a term tells
about a protected value is estimated from the whole corpus as the share of the value's information content
that the term gives: pointwise mutual information over information content. It is 1 if the term occurs only
next to the value and near 0 for ordinary words. Terms above a threshold are generalised, above a second one
removed. A term counts only if it was seen next to the value in several different contexts, so copies of one
text prove nothing. A term that tells is reported wherever it stands, also far from the value and in texts
without it: each place leads back to the places that have both.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from districtflow.llm.common import text_or_empty
from districtflow.session import materialize

PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")}
#: Where a long run of these characters cannot start a match, neither can its later characters.
RUNS = {"email": "[A-Za-z0-9._%+-]", "ip": "[0-9]"}
RUN_STARTS = {kind: re.compile(f"(?<!{run}){PATTERNS[kind].pattern}") for kind, run in RUNS.items()}
KINDS = (*PATTERNS, "term")
TERM = re.compile(r"[^\W_]+")
TERM_SPLIT = r"[^\p{L}\p{N}]+"
#: Words before and after a protected value that can be terms about it. Those of up to ``SHORT_TERM_CHARS`` are
#: terms too, as many names are short, but don't count here: articles and prepositions take no other word's place.
REACH = 5
SHORT_TERM_CHARS = 2
LEAST_CONTEXTS = 3
#: Slots of the bitmap that rules out terms; 2 MB, however many terms there are.
SLOT_BITS = 24
GENERALISE_FROM = 0.85
REMOVE_FROM = 0.95


def digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[-1::-2])) + sum(doubled)) % 10 == 0


def is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in value.split("."))
    if kind == "card":
        return 16 <= len(digits(value)) <= 19 and passes_luhn(digits(value))
    return kind == "email" or 8 <= len(digits(value)) <= 15


def matches(kind: str, text: str) -> Iterator[re.Match]:
    """All matches of a kind's pattern, in time that grows with the text, however long its runs are."""
    if kind not in RUN_STARTS:
        yield from PATTERNS[kind].finditer(text)
        return
    end = 0
    # The rest of a run that the last match ended in can start the next one.
    while match := PATTERNS[kind].match(text, end) or RUN_STARTS[kind].search(text, end):
        yield match
        end = match.end()


def protected_values(text: str) -> list[tuple[int, int, int, str]]:
    """Spans (place in KINDS, start, end, normalised value) of valid matches, by kind and start."""
    found = []
    for rank, kind in enumerate(PATTERNS):
        if ("@" if kind == "email" else "+" if kind == "phone" else "") in text:
            for match in matches(kind, text):
                if is_valid(kind, match[0]):
                    found.append((rank, match.start(), match.end(), match[0].lower() if kind == "email" else digits(match[0])))
    return found


def _within_reach(terms: list[re.Match]) -> list[re.Match]:
    """The first terms up to the last that lies within reach."""
    longer = [i for i, m in enumerate(terms) if len(m[0]) > SHORT_TERM_CHARS]
    return terms[:longer[REACH - 1] + 1] if len(longer) >= REACH else terms


def nearby_terms(text: str, found: list[tuple[int, int, int, str]]) -> Iterator[tuple]:
    """Terms around each protected value: value, term, context, and whether it is the value's first."""
    taken = bytearray(len(text) if found else 0)
    for _, start, end, _ in found:
        taken[start:end] = b"\1" * (end - start)
    for _, start, end, value in found:
        left, right = max(0, start - 40 * REACH), end + 40 * REACH
        terms = [m for m in TERM.finditer(text, left, right) if 1 not in taken[m.start():m.end()]]
        terms = _within_reach([m for m in terms if m.end() <= start][::-1])[::-1] + _within_reach([m for m in terms if m.start() >= end])
        context = " ".join(m[0].lower() for m in terms)
        for i, match in enumerate(terms):
            yield value, match[0].lower(), context, i == 0


SPAN = pa.struct([("rank", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
NEARBY = pa.struct([("value", pa.string()), ("term", pa.string()), ("context", pa.string()), ("first", pa.bool_())])
SCANNED = ("row string, id long, n_chars long, base array<struct<rank int, start int, end int>>, "
           "nearby array<struct<value string, term string, context string, first boolean>>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base, nearby, sizes = [], [], []
        for text in (t.as_py() for t in batch["text"]):
            found = protected_values(text)
            sizes.append(len(text))
            base.append([dict(zip(("rank", "start", "end"), f)) for f in found])
            nearby.append([dict(zip((f.name for f in NEARBY), t)) for t in nearby_terms(text, found)])
        yield pa.record_batch([batch["row"], batch["id"], pa.array(sizes, pa.int64()), pa.array(base, pa.list_(SPAN)),
                               pa.array(nearby, pa.list_(NEARBY))], names=["row", "id", "n_chars", "base", "nearby"])


def term_disclosure(nearby: DataFrame, texts: DataFrame, n_places: int) -> DataFrame:
    """``value``, ``term`` and ``disclosure``, the share of the value's information content that the term gives.

    ``n_places`` is the number of places in the corpus at which a term could stand; its size hardly matters.
    """
    together = (nearby.groupBy("value", "term", "context").agg(F.count("*").alias("n"))
                .groupBy("value", "term").agg(F.sum("n").alias("n_together"), F.count("*").alias("n_contexts"))
                .where(F.col("n_contexts") >= LEAST_CONTEXTS))
    values = nearby.where("first").groupBy("value").agg(F.count("*").alias("n_value"))
    terms = texts.select(F.explode(F.split(F.lower("text"), TERM_SPLIT)).alias("term")).where("term != ''")
    counts = terms.groupBy("term").agg(F.count("*").alias("n_term"))
    missing = F.log2(F.greatest("n_term", "n_together") / F.col("n_together"))
    information = F.log2(F.greatest(F.lit(2.0), F.lit(float(n_places)) / F.col("n_value")))
    return (together.join(values, "value").join(counts, "term")
            .select("value", "term", F.greatest(F.lit(0.0), 1 - missing / information).alias("disclosure")))


def term_places(texts: DataFrame, telling: DataFrame) -> DataFrame:
    """``row``, ``start``, ``end`` and ``disclosure`` of every place of a telling term outside protected values.

    A bitmap of hashes rules out nearly all other terms while texts are read; the join on the term itself decides.
    """
    slot = F.shiftrightunsigned(F.crc32(F.col("term").cast("binary")), 32 - SLOT_BITS)
    slots = telling.select(slot.alias("slot"))
    parts = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bitmap = {row["part"]: bytes(row["bits"]) for row in parts.collect()}  # a fixed number of rows of 4 kB at most
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value

        def may_tell(term: str) -> bool:
            # Spark numbers its buckets from 1, and slot 0 belongs to bucket 0.
            at = zlib.crc32(term.lower().encode()) >> (32 - SLOT_BITS)
            part, bit = ((at - 1) // 32768 + 1, (at - 1) % 32768) if at else (0, 0)
            return part in bits and bool(bits[part][bit >> 3] >> (bit & 7) & 1)

        for batch in batches:
            places = []
            for row, text in zip(batch["row"], batch["text"]):
                text = text.as_py()
                if terms := set(filter(may_tell, set(TERM.findall(text)))):
                    values = protected_values(text)
                    places += [(row.as_py(), m[0].lower(), m.start(), m.end()) for m in TERM.finditer(text)
                               if m[0] in terms and not any(s < m.end() and m.start() < e for _, s, e, _ in values)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*places) if places else [[]] * 4, [pa.string(), pa.string(), pa.int32(), pa.int32()])],
                                  names=["row", "term", "start", "end"])

    if not bitmap:
        return texts.sparkSession.createDataFrame([], "row string, start int, end int, disclosure double")
    found = texts.select("row", "text").mapInArrow(find, "row string, term string, start int, end int")
    return found.join(telling, "term").select("row", "start", "end", "disclosure").distinct()


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       generalise_from: float = GENERALISE_FROM) -> DataFrame:
    """One row per document: the id, ``base`` and ``found``.

    ``base`` holds spans (rank in ``KINDS``, start, end) of protected values, ``found`` also every place of a term
    that discloses one, with the ``disclosure`` of each span (1 for the values). Both are ordered by kind and start;
    offsets count code points and the end is exclusive. Null and empty texts have no spans.
    """
    text = text_or_empty(text_col)
    # Texts are read twice, so rows are told apart by what they hold; equal rows have equal spans.
    row = F.concat_ws(":", F.col(id_col).cast("string"), F.md5(text.cast("binary")))
    texts = docs.select(row.alias("row"), F.col(id_col).cast("long").alias("id"), text.alias("text"))
    scanned = materialize(texts.mapInArrow(_scan, SCANNED))
    nearby = scanned.select(F.inline("nearby"))
    n_places = scanned.agg(F.sum("n_chars")).first()[0] or 1
    telling = materialize(term_disclosure(nearby, texts, n_places).where(F.col("disclosure") >= generalise_from)
                          .groupBy("term").agg(F.max("disclosure").alias("disclosure")))
    spans = (term_places(texts, telling).groupBy("row")
             .agg(F.collect_list(F.struct(F.lit(KINDS.index("term")).alias("rank"), "start", "end", "disclosure")).alias("terms")))
    values = F.transform("base", lambda s: F.struct(s["rank"].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), F.lit(1.0).alias("disclosure")))
    found = F.when(F.col("terms").isNull(), values).otherwise(F.array_sort(F.concat(values, "terms")))
    return scanned.join(spans, "row", "left").select(F.col("id").alias(id_col), "base", found.alias("found"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == KINDS.index(kind))).cast("long")


def sanitised(text: str, spans: list, remove_from: float = REMOVE_FROM) -> str:
    """The text with values replaced by their kind, telling terms by what sort of word they are or by nothing."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            value, kind = text[span["start"]:span["end"]], KINDS[span["rank"]]
            if kind == "term":
                kind = "" if span["disclosure"] >= remove_from else "number" if value.isdigit() else "name" if value[0].isupper() else "word"
            parts += [text[at:span["start"]], f"[{kind}]" if kind else ""]
            at = span["end"]
    return "".join([*parts, text[at:]])


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rewrite the text of every document without its personal data; ids must be unique, null texts stay null."""
    replace = F.udf(lambda text, spans: text if text is None or not spans else sanitised(text, spans), "string")
    found = find_personal_data(docs, id_col, text_col).select(F.col(id_col).alias("_id"), "found")
    joined = docs.join(found, docs[id_col].eqNullSafe(found["_id"]), "left").drop("_id")
    return joined.withColumn(text_col, F.when(F.size("found") > 0, replace(text_col, "found")).otherwise(F.col(text_col))).drop("found")
