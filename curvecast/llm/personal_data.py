"""Find personal data, and the terms in the same documents that give it away.

Mail addresses, IP addresses, card and phone numbers are found by their form.
Each distinct value is a protected entity.  A term discloses an entity as far as
meeting the term points to the entity: with p(e) the share of documents holding
the entity and p(e | t) its share among those holding the term, the term carries
log(p(e | t) / p(e)) / log(1 / p(e)) of the entity's information (1: the term
occurs with no other).  p(e | t) is smoothed towards p(e), so that entities and
terms that occur once count as well, as far as the corpus is large enough for
their meeting to say something.  Terms above a threshold are spans wherever they
occur, also in documents without the entity; redaction generalises or removes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.llm.spans import SPAN, blank_out, matches
from curvecast.llm.tables import saved

BASE_KINDS = ("email", "ip", "card", "phone")

# Runs are taken whole from where they start, so that long ones are read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
TERM = r"[\p{L}\p{N}]{4,}+"
FREE_TERM = rf"(?<![\p{{L}}\p{{N}}\x00]){TERM}(?!\x00)"  # where zero characters stand for spans: terms that none cuts
SLOTS = 1 << 23  # bits of the filter that spares most words the search for disclosing terms


def digits(match: Column) -> Column:
    return F.regexp_replace(match, r"[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits' sum, every second from the right doubled and its own digits summed, ends in 0."""
    figures = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, F.ascii(d) - 48).otherwise(
        (F.ascii(d) - 48) * 2 - F.when(F.ascii(d) > 52, 9).otherwise(0)))
    return F.aggregate(F.slice(figures, 1, F.length(number)), F.lit(0), lambda a, d: a + d) % 10 == 0


def base_spans(text: Column) -> Column:
    """Spans of the four kinds that their form gives away, in order."""
    card = lambda m, _: F.length(digits(m)).between(14, 19) & passes_luhn(digits(m))
    return F.array_sort(F.concat(
        matches(text, "email", 0, EMAIL),
        matches(text, "ip", 1, IP, lambda m, _: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        matches(text, "card", 2, CARD, card),
        matches(text, "phone", 3, PHONE, lambda m, _: F.length(digits(m)).between(10, 15))))


def terms_outside(text: Column, spans: Column) -> Column:
    """The distinct terms of a text, in lower case, that no span touches."""
    free = blank_out(text, spans, lambda _: F.lit("\0"))
    return F.array_distinct(F.transform(F.regexp_extract_all(free, F.lit(FREE_TERM), F.lit(0)), F.lower))


def any_of(terms: Column) -> Column:
    """A pattern for whole words that are one of the terms in any case; a dotted capital I is two characters in lower case."""
    words = F.replace(F.array_join(terms, "|"), F.lit("i\u0307"), F.lit("\u0130"))
    return F.concat(F.lit(r"(?<![\p{L}\p{N}])(?iu:"), words, F.lit(r")(?![\p{L}\p{N}])"))


def disclosing_terms(rows: DataFrame, words: DataFrame, disclosure: float, smoothing: float) -> DataFrame:
    """The terms that carry the given share of any entity's information.

    rows has row_key, base and terms; words has a row for each of the terms.  Entities found in the same rows meet every term equally often
    and count as one, so a long list of them costs no more than its first.
    """
    total = rows.count()
    holders = rows.where(F.size("base") > 0).select("row_key", F.explode(F.array_distinct(F.transform("base", lambda s: s["value"]))).alias("entity"))
    entities = holders.groupBy("entity").agg(F.count("*").alias("n_entity"), F.sum(F.col("row_key").cast("decimal(20,0)")).alias("places"))
    alike = holders.join(entities.where(F.col("n_entity") < total), "entity").select("row_key", "n_entity", "places").distinct()
    pairs = rows.where(F.size("base") > 0).select("row_key", "terms").join(alike, "row_key").select(
        "n_entity", "places", F.explode("terms").alias("term")).groupBy("n_entity", "places", "term").agg(F.count("*").alias("n_both"))
    usual = F.col("n_entity") / total
    given = (F.col("n_both") + smoothing * usual) / (F.col("n_term") + smoothing)
    counts = words.groupBy("term").agg(F.count("*").alias("n_term"))
    return pairs.join(counts, "term").where(F.log(given / usual) >= -disclosure * F.log(usual)).select("term").distinct()


def perhaps_in(terms: DataFrame) -> Column:
    """Whether the column term may be among terms: true for all of them and for few others."""
    slot = F.pmod(F.xxhash64("term"), F.lit(SLOTS))
    bits = terms.select(F.floor(slot / 64).alias("id"), F.expr("shiftleft(1L, cast(pmod(xxhash64(term), 64) as int))").alias("bit")).groupBy("id").agg(F.bit_or("bit").alias("bits"))
    every = terms.sparkSession.range(SLOTS // 64).join(bits, "id", "left").agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("all"))
    return F.getbit(F.get(every.select(F.col("all.bits")).scalar(), F.floor(slot / 64).cast("int")), F.pmod(slot, F.lit(64)).cast("int")) == 1


def find_personal_data(docs: DataFrame, disclosure: float = 0.8, smoothing: float = 2.0) -> DataFrame:
    """Every row of docs but its text, with base (spans by form) and all (with the disclosing terms).

    A term is disclosing if it carries at least the given share of an entity's
    information, estimated as if smoothing more documents held the term and met
    the entity as often as any document does.  All counts cover all documents
    whole.  A null text counts as empty.  Repeated rows count as often as they
    occur.
    """
    keep = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(*keep, text.alias("text"), F.xxhash64(F.to_json(F.struct(*keep)), text).alias("row_key"))
    rows = saved(keyed.withColumns({"base": base_spans(F.col("text"))}).select(
        *keep, "row_key", "base", terms_outside(F.col("text"), F.col("base")).alias("terms")), "personal_spans")
    words = rows.select("row_key", F.explode("terms").alias("term"))
    revealing = saved(disclosing_terms(rows, words, disclosure, smoothing), "disclosing_terms")

    found = words.where(perhaps_in(revealing)).join(revealing, "term").groupBy("row_key").agg(F.collect_set("term").alias("terms"))
    places = keyed.select("row_key", "text").join(found.select("row_key", "terms", any_of(F.col("terms")).alias("pattern")), "row_key").select("row_key", matches(
        F.col("text"), "term", 4, F.col("pattern"), lambda m, _: F.array_contains("terms", F.lower(m))).alias("places")).groupBy("row_key").agg(F.first("places").alias("places"))
    apart = lambda t: ~F.exists("base", lambda s: (t["start"] <= s["end"]) & (s["start"] <= t["end"]))
    terms = F.transform(F.filter(F.coalesce("places", F.array().cast(f"array<{SPAN}>")), apart), lambda t: t.withField("value", F.lower(t["value"])))
    return rows.join(places, "row_key", "left").select(*keep, "base", F.array_sort(F.concat("base", terms)).alias("all"))


def redact(text: Column, spans: Column) -> Column:
    """The text with personal data replaced by its kind; disclosing terms are generalised to [NUMBER] or removed."""
    general = lambda s: F.when(s["kind"] != "term", F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).when(s["value"].rlike("^[0-9]+$"), "[NUMBER]").otherwise("")
    return blank_out(text, spans, general)
