"""From raw documents to training ids: filter, deduplicate, mix, tokenize.

Each stage takes (spark, docs, location) and returns a DataFrame, which is
written before the next stage reads it. All but the last return the columns of
their input, whatever these are, for the rows that go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm import exact_dedup, mixing, pieces, quality_rules, simhash
from rosterline.llm.storage import keep


def _numbered(docs: DataFrame) -> DataFrame:
    """Every document whole as ``doc`` with a number of its own, written so that it stays; ids may be missing or repeat."""
    doc = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    return keep(docs.select(F.monotonically_increasing_id().alias("row"), doc), "numbered-documents")


def _by_number(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("row").alias("doc_id"), "doc.text")


def _one_each(rows: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """Exactly one of the numbered documents for each group: that with the smallest id, NULL last."""
    members = groups.select(F.col("doc_id").alias("row"), F.col(group).alias("group"))
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    first = rows.select("row", "doc.doc_id").join(members, "row").groupBy("group").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.where(quality_rules.verdict(F.col("text"))["kept"])


def drop_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each text."""
    rows = _numbered(docs)
    return _one_each(rows, exact_dedup.deduplicate(_by_number(rows), exact_dedup.fresh_index(spark)), "keep_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    rows = _numbered(docs)
    return _one_each(rows, simhash.near_duplicates(_by_number(rows), shingle=3, bits=3), "component_id")


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Each document as often as the mix takes it, which may be never, once or twice."""
    return mixing.draw(docs)


def tokenize(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The SentencePiece ids of every text in the mix."""
    encoded = pieces.segment(docs, spelled=1)
    return encoded.select("doc_id", "n_pieces", F.col("segmentations")[0]["pieces"].alias("pieces"), "exact")


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents in a folder; the result of the last one is computed when it is read."""
    docs = spark.read.parquet(f"{location.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, location), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, location)
