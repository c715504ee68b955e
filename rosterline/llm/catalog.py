"""Packaged text jobs: each takes (spark, location) and works on a whole table in that folder.

``location`` is a folder with ``documents.parquet`` (doc_id, text, source) and
``pages.parquet`` (page_id, url, html). The operators in the other modules take
any DataFrame with those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm import (
    alignment,
    exact_dedup,
    html_text,
    mixing,
    pieces,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    url_rules,
    warc,
)
from rosterline.llm import personal_data as personal_data_finder
from rosterline.llm.storage import new_folder


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How often a training mix of 1.5 times the corpus takes each document, sources weighing 3, 1, 2 in turn."""
    return mixing.mix(_table(spark, location, "documents"))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Stable shard and slot of every document over 24 shards, and its shard over 25."""
    return sharding.assign_shards(_table(spark, location, "documents"), shards=24)


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Which document stands for each text, for every document, against a new digest index."""
    return exact_dedup.deduplicate(_table(spark, location, "documents"), exact_dedup.fresh_index(spark))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Counts, base test and verdict of the quality rules for every document."""
    return quality_rules.judge(_table(spark, location, "documents"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: three-word shingles, at most three bits apart."""
    return simhash.near_duplicates(_table(spark, location, "documents"), shingle=3, bits=3)


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Words left of every document once passages of 13 words or more from earlier documents are cut, as a digest."""
    cut = substring_dedup.remove_repeats(_table(spark, location, "documents"), window=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def piece_segmentation(spark: SparkSession, location: str, model_file: str | None = None) -> DataFrame:
    """The four best SentencePiece segmentations of every document with their scores, and a decoding check of each."""
    return pieces.segment(_table(spark, location, "documents"), model_file)


def page_text(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return html_text.extract(_table(spark, location, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def page_archives(spark: SparkSession, location: str) -> DataFrame:
    """Archive every web page in a new folder of WARC files and list what the archives hold, read back and verified.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to,
    target_uri and verified.
    """
    folder = new_folder(spark, "page-archives")
    warc.write_archives(_table(spark, location, "pages"), folder)

    def page(urn: str):
        return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri", "verified")


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the identifiers' places, and all spans.

    A span reads kind:start:end; spans are joined by commas, by kind and place.
    """
    kinds = personal_data_finder.KINDS

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = personal_data_finder.find_personal_data(_table(spark, location, "documents"))
    names = F.col("spans.kind")
    counts = [(F.size(names) - F.size(F.array_remove(names, k))).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias(
        "base_sha256"), listed("spans").alias("spans"))


def tokenizer_links(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece model are linked in every document."""
    return alignment.link_statistics(_table(spark, location, "documents"))


# Sites under .com, one of them without its English pages but for the main host, and no Spanish or French pages under .net.
ADDRESS_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the address of every web page, by ``ADDRESS_RULES``."""
    rules = spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string")
    return url_rules.judge(_table(spark, location, "pages"), rules)
