"""Exact deduplication against a persistent digest index.

The index is a Parquet table bucketed and sorted by the SHA-256 digest of the
normalised text, one row per distinct text ever seen. A batch is reduced to
one row per digest, anti-joined with the index by sort-merge, and only the
unseen digests are appended, so an arriving batch never shuffles the index and
copies never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.storage import keep, new_folder
from rosterline.llm.text import SPACE_RUN, whole


def text_digest(text):
    """SHA-256 (lowercase hex) of the text with every run of white space as one space; NULL is the empty text."""
    return F.sha2(F.regexp_replace(whole(text), SPACE_RUN, " "), 256)


class DigestIndex:
    """A bucketed table of (digest, keep_id) in the shared folder, usable by later sessions.

    ``name`` is the table's name in this session's catalog and ``path`` its
    folder. ``buckets`` is fixed when the index is created; aim at buckets of
    about a gigabyte at the index's final size.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int):
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id BIGINT) USING parquet "
                  f"OPTIONS (path '{path}') CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS")

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, new: DataFrame) -> None:
        (new.select("digest", "keep_id").repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .option("path", self.path).bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name))


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add the batch's unseen texts to ``index`` and say for each row which document stands for its text.

    Of equal new texts the smallest ``doc_id`` stays; a text that an earlier
    batch brought keeps its earlier document. Returns one row per input row:
    doc_id, keep_id, group_size (rows of this batch with the text), kept,
    text_sha256. Rows that repeat a ``doc_id`` share its fate, and a NULL id is
    an id of its own that stays only if no other row has the text. Running the
    same batch again changes nothing.
    """
    rows = keep(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    groups = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size"))
    unseen = groups.join(index.rows().hint("merge"), "digest", "left_anti")
    index.append(unseen.select("digest", F.col("first_id").alias("keep_id")))
    known = groups.join(index.rows().hint("merge"), "digest").select("digest", "keep_id", "group_size")
    return rows.join(known, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def fresh_index(spark: SparkSession) -> DigestIndex:
    """An empty index of its own in the shared folder, with as many buckets as the session has shuffle partitions."""
    path = new_folder(spark, "digest-index")
    return DigestIndex(spark, "digest_index_" + path[-12:], path, int(spark.conf.get("spark.sql.shuffle.partitions")))
