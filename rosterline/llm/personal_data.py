"""Finding personal data, and the terms that give it away.

Direct identifiers (e-mail and IP addresses, payment cards, phone numbers) are
found by pattern and check digit. A word can disclose one just as well when it
hardly ever occurs without it. How much a term tells is measured over the whole
corpus: its pointwise mutual information with the identifier, as a share of the
identifier's own information (log N/n). At 1 the term never occurs elsewhere,
so knowing the term is knowing the identifier. Terms above one threshold are
generalised, above a higher one removed.

Most identifiers occur once or twice, too seldom to tell anything about a word.
What they share, such as a mail domain or a number's prefix, occurs more often,
so a term is measured against these parts as well.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.storage import keep
from rosterline.llm.text import let, whole

KINDS = ("email", "ip", "card", "phone")
# Possessive, and only from where a run of characters begins, so that a long run is read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"(?<!\p{L})\p{L}{3,}"


@dataclass(frozen=True)
class Disclosure:
    """When a term counts as giving an identifier away.

    ``documents``: how many different texts must have the two together, however
    far apart; ``generalise`` and ``remove``: thresholds of the share of the
    identifier's information that the term carries. Pairs that luck alone would
    bring about once in the corpus do not count.
    """

    documents: int = 5
    generalise: float = 0.8
    remove: float = 0.95


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether 13 to 19 digits have the right check digit."""

    def total(backward: Column) -> Column:
        def add(sum_: Column, i: Column) -> Column:
            d = F.substring(backward, i, F.lit(1)).cast("int")
            return sum_ + F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

        return F.aggregate(F.sequence(F.lit(1), F.length(backward)), F.lit(0), add) % 10 == 0

    return F.when(F.length(_digits(value)).between(13, 19), let(F.reverse(_digits(value)), total)).otherwise(F.lit(False))


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: let(
            F.ltrim(p, F.lit("0")), lambda q: (F.length(q) < 3) | ((F.length(q) == 3) & (q <= "255"))))
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def located(text: Column, pattern: str | Column) -> Column:
    """Matches of a pattern, left to right: array of (start, end, value); ``start`` and ``end`` count code points."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern

    def spans(x: Column) -> Column:
        gaps, values = x["gaps"], x["values"]
        steps = F.transform(values, lambda v, i: F.struct(
            F.length(F.get(gaps, i)).alias("skip"), F.length(v).alias("n"), v.alias("value")))

        def sums(at: Column, s: Column) -> Column:
            return F.concat(at, F.array(F.element_at(at, -1) + s["skip"] + s["n"]))

        return let(steps, lambda m: let(F.aggregate(m, F.array(F.lit(0)), sums), lambda e: F.transform(
            m, lambda s, i: F.struct((F.get(e, i) + s["skip"]).alias("start"), F.get(e, i + 1).alias("end"), s["value"]))))

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"))
    return let(parts, spans)


def _identifiers(text: Column) -> Column:
    """All valid identifiers of a text as (kind, start, end, value), by kind and place."""

    def of_kind(kind: str) -> Column:
        sure = F.filter(located(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
        return F.transform(sure, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"], s["value"]))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return F.when(F.rlike(text, F.lit("[@0-9]")), F.concat(*map(of_kind, KINDS))).otherwise(none)


def _by_place(spans: Column) -> Column:
    return F.array_sort(spans, lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0))


def _blanked(text: Column, found: Column) -> Column:
    """The text with spaces over its identifiers, so that everything else keeps its place."""

    def step(done: Column, x: Column) -> Column:
        at, start = done["at"], F.greatest(done["at"], x["start"])
        return F.struct(
            F.concat(done["out"], F.substring(text, at + 1, start - at), F.repeat(F.lit(" "), x["end"] - start)).alias("out"),
            F.greatest(at, x["end"]).alias("at"))

    done = F.aggregate(_by_place(found), F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step)
    return F.when(F.size(found) > 0, let(done, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))
                  ).otherwise(text)


def _entities(x: Column) -> Column:
    """What a term can give away about an identifier, as (kind, value): itself, its parts and that there is one.

    Parts are an e-mail address's domain and names, an IP address's networks,
    a card's issuer, and a phone number's area and exchange.
    """
    value, digits = F.lower(x["value"]), _digits(x["value"])
    names = F.regexp_extract_all(F.substring_index(value, "@", 1), F.lit("[a-z]{3,}"), F.lit(0))
    parts = (F.when(x["kind"] == "email", F.concat(
        F.array(value, F.concat(F.lit("@"), F.substring_index(value, "@", -1))),
        F.transform(names, lambda n: F.concat(n, F.lit("@")))))
        .when(x["kind"] == "ip", F.array(value, *(F.concat(F.substring_index(value, ".", n), F.lit(".*")) for n in (2, 3))))
        .when(x["kind"] == "card", F.array(digits, F.concat(F.substring(digits, 1, 6), F.lit("*"))))
        .otherwise(F.array(digits, *(F.concat(F.substring(digits, 1, n), F.lit("*")) for n in (4, 7)))))
    return F.transform(F.concat(parts, F.array(F.lit("*"))), lambda v: F.struct(x["kind"].alias("kind"), v.alias("value")))


def _telling_terms(texts: DataFrame, disclosure: Disclosure) -> DataFrame:
    """(term, action) for the words that give an entity away. All the counts are of texts; each combines before its shuffle."""
    told = texts.where(F.size("found") > 0).select(
        "digest", F.explode(F.array_distinct(F.flatten(F.transform("found", _entities)))).alias("entity"))
    entities = keep(told.groupBy("entity").agg(F.count("*").alias("of_entity")).where(
        F.col("of_entity") >= disclosure.documents), "disclosed-entities")
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("rest"), F.lit(TERM), F.lit(0)))).alias("term")
    terms = keep(texts.select(words).groupBy("term").agg(F.count("*").alias("of_term")).where(
        F.col("of_term") >= disclosure.documents), "term-counts")
    # Only texts with an entity that has the support are paired with their words.
    known = told.join(entities, "entity").groupBy("digest").agg(F.collect_list(F.struct("entity", "of_entity")).alias("entities"))
    pairs = (texts.join(known, "digest").select("entities", words).select("term", F.explode("entities").alias("e"))
             .groupBy("e.entity", "e.of_entity", "term").agg(F.count("*").alias("both"))
             .where(F.col("both") >= disclosure.documents).join(terms, "term"))
    corpus = F.lit(float(texts.count() + 1))
    shared = F.log2(F.col("both") * corpus / (F.col("of_term") * F.col("of_entity")))
    # Bits of evidence against luck (Chernoff's bound), of which every doubling of the pairs looked at takes one.
    apart = F.col("of_term") - F.col("both")
    evidence = F.col("both") * shared + F.when(apart > 0, apart * F.log2(
        apart / F.col("of_term") / (1 - F.col("of_entity") / corpus))).otherwise(0.0)
    looked_at = math.log2(max(entities.count() * terms.count(), 1))
    return pairs.where(evidence >= looked_at).withColumn("share", shared / F.log2(corpus / F.col("of_entity"))).groupBy("term").agg(
        F.max("share").alias("share")).where(F.col("share") >= disclosure.generalise).select(
        "term", F.when(F.col("share") >= disclosure.remove, "remove").otherwise("generalise").alias("action"))


def find_personal_data(docs: DataFrame, disclosure: Disclosure = Disclosure()) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (kind, start, end, action) by kind and place.

    Kinds are email, ip, card and phone, whose action is "remove", then "term"
    for disclosing words, whose action is "generalise" or "remove". A disclosing
    word is reported wherever it stands, also in documents without the
    identifier. ``end`` is exclusive; both count code points. NULL and empty
    texts have none.
    """
    text = whole(F.col("text"))
    # Copies are one text, and each is read once.
    texts = keep(docs.select(text.alias("text")).distinct().select(F.sha2("text", 256).alias("digest"), let(
        F.struct("text", _identifiers(F.col("text")).alias("found")),
        lambda t: F.struct(t["found"].alias("found"), _blanked(t["text"], t["found"]).alias("rest"))).alias("t")).select(
        "digest", "t.*"), "identifiers")
    telling = keep(_telling_terms(texts, disclosure), "telling-terms")

    # The spellings of telling terms that a text has make the pattern that finds their places in it.
    spelled = texts.select("digest", F.explode(F.array_distinct(F.regexp_extract_all("rest", F.lit(TERM), F.lit(0)))).alias("word"))
    mine = spelled.withColumn("term", F.lower("word")).join(telling, "term").groupBy("digest").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "action"))).alias("actions"))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.map_keys("actions"), "|"), F.lit(r")(?!\p{L})"))
    places = F.transform(located(F.col("rest"), pattern), lambda s: F.struct(
        F.lit("term").alias("kind"), s["start"], s["end"], F.element_at("actions", s["value"]).alias("action")))
    extra = texts.join(mine, "digest").select("digest", places.alias("extra"))

    base = F.transform("found", lambda s: F.struct(s["kind"], s["start"], s["end"], F.lit("remove").alias("action")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,action:string>>")
    spans = keep(texts.select("digest", base.alias("base")).join(extra, "digest", "left").select(
        "digest", F.concat("base", F.coalesce("extra", none)).alias("spans")).where(F.size("spans") > 0), "personal-spans")
    return docs.select("doc_id", F.sha2(text, 256).alias("digest")).join(spans, "digest", "left").select(
        "doc_id", F.coalesce("spans", none).alias("spans"))


def sanitise(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, text) with removed spans cut and generalised terms replaced by ``[word]``, identifiers by ``[kind]``."""

    def parts(s: Column) -> Column:
        text, spans = s["text"], s["spans"]

        def step(done: Column, x: Column) -> Column:
            label = F.when((x["kind"] == "term") & (x["action"] == "remove"), "").when(x["kind"] == "term", "[word]").otherwise(
                F.concat(F.lit("["), x["kind"], F.lit("]")))
            # Spans of two kinds may overlap; the later one then only takes what is left.
            return F.struct(F.concat(done["out"], F.when(x["start"] >= done["at"], F.concat(
                F.substring(text, done["at"] + 1, x["start"] - done["at"]), label)).otherwise("")).alias("out"),
                F.greatest(done["at"], x["end"]).alias("at"))

        done = F.aggregate(_by_place(spans), F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step)
        return let(done, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))

    both = docs.select("doc_id", whole(F.col("text")).alias("text")).join(found.dropDuplicates(["doc_id"]), "doc_id", "left")
    return both.select("doc_id", F.when(F.size("spans") > 0, let(F.struct("text", "spans"), parts)).otherwise(
        F.col("text")).alias("text"))
