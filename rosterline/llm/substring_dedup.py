"""Removing passages that repeat across documents.

A window is a fixed number of consecutive words. Its minimiser is the
five-word run inside it with the smallest hash, so equal windows have equal
minimisers wherever they stand, and neighbouring windows mostly share one. The
consecutive windows that share a minimiser travel as one packed string to the
minimiser's bucket, where they are sorted by document and every window gets the
smallest document that holds it.

Only text that can repeat travels: minimisers are counted first, and those of
one document alone drop out with all their windows. Equal packed strings are
folded on the way, so a passage in a third of all documents reaches its bucket
once, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.storage import keep

GRAM = 5
MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """Words between runs of space, tab, line feed, vertical tab, form feed and carriage return."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def packed_runs(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(minimiser, first window, window count) of every run of windows with the same minimiser."""
    n = len(words) - window + 1
    if n < 1:
        return (np.empty(0, np.int64),) * 3
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    grams = np.zeros(len(words) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        grams = (grams ^ hashes[k:k + len(grams)]) * MIX
        grams ^= grams >> np.uint64(31)
    least = grams[:n].copy()
    for k in range(1, window - GRAM + 1):
        np.minimum(least, grams[k:k + n], out=least)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return least[first].view(np.int64), first, np.diff(np.append(first, n))


def _repeated(docs: list[int], counts: list[int]) -> pa.Array:
    return pa.array(np.repeat(np.array(docs, np.int64), counts))


def _minimisers(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [np.unique(packed_runs(split_words(t), window)[0]) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.empty(0, np.int64), *found])),
                 _repeated(b.column("doc_id").to_pylist(), [len(x) for x in found])], names=["m", "doc_id"])

    return run


def _pack(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            docs, versions, texts, marks = (b.column(c).to_pylist() for c in ("doc_id", "version", "text", "shared"))
            runs, packs = [(np.empty(0, np.int64),) * 2], []
            for text, shared in zip(texts, marks, strict=True):
                words = split_words(text)
                m, first, count = packed_runs(words, window)
                mine = np.isin(m, np.array(shared, np.int64))
                runs.append((m[mine], first[mine]))
                packs += [b" ".join(words[s:e]) for s, e in
                          zip(first[mine].tolist(), (first + count + window - 1)[mine].tolist(), strict=True)]
            m, first = (np.concatenate(x) for x in zip(*runs, strict=True))
            yield pa.RecordBatch.from_arrays(
                [*(_repeated(ids, [len(x) for x, _ in runs[1:]]) for ids in (docs, versions)), pa.array(first.astype(np.int32)),
                 pa.array(m), pa.array(packs, pa.binary())], names=["doc_id", "version", "start", "m", "pack"])

    return run


def _first_holders(window: int):
    """Over packed strings sorted by minimiser and document: the first document that holds each of their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, holder = None, {}
        for b in batches:
            firsts = []
            for m, doc, pack in zip(*(b.column(c).to_pylist() for c in ("m", "doc_id", "pack")), strict=True):
                if m != bucket:
                    bucket, holder = m, {}
                words = pack.split(b" ")
                firsts.append([holder.setdefault(b" ".join(words[i:i + window]), doc)
                               for i in range(len(words) - window + 1)])
            yield pa.RecordBatch.from_arrays([b.column("m"), b.column("digest"), pa.array(firsts, pa.list_(pa.int64()))],
                                             names=["m", "digest", "firsts"])

    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for text, starts in zip(b.column("text").to_pylist(), b.column("starts").to_pylist(), strict=True):
                words = split_words(text)
                gone = np.zeros(len(words), bool)
                for k in range(window if starts else 0):
                    gone[np.array(starts) + k] = True
                kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if starts else words
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
            n, removed, text = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(text, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return run


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and ``kept``, its words without repeated passages.

    A word goes if a window covering it also starts in a document with a
    smaller id; windows are judged on the texts as given. ``kept`` has one space
    between words. Texts shorter than a window, empty and NULL texts lose
    nothing. A document with a NULL id keeps its text and takes none from others;
    texts that share an id take nothing from each other.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("version"))
    marks = texts.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(_minimisers(window), "m long, doc_id long")
    shared = keep(marks.groupBy("m").agg(F.count("*").alias("n")).where("n > 1").select("m"), "shared-minimisers")
    by_doc = keep(marks.join(shared, "m").groupBy("doc_id").agg(F.collect_list("m").alias("shared")), "marked-documents")
    texts = keep(texts.join(by_doc, "doc_id", "left"), "marked-texts")

    packs = keep(texts.where("shared IS NOT NULL").mapInArrow(_pack(window), "doc_id long, version long, start int, m long, pack binary")
                 .withColumn("digest", F.xxhash64("pack")), "packed-windows")
    distinct = keep(packs.groupBy("m", "pack").agg(F.min("doc_id").alias("doc_id")), "distinct-windows")
    firsts = (distinct.withColumn("digest", F.xxhash64("pack")).repartition("m").sortWithinPartitions("m", "doc_id")
              .mapInArrow(_first_holders(window), "m long, digest long, firsts array<long>"))
    earlier = F.filter(F.transform("firsts", lambda f, i: F.when(f < F.col("doc_id"), F.col("start") + i)),
                       lambda p: p.isNotNull())
    starts = keep(packs.select("doc_id", "version", "start", "m", "digest").join(firsts, ["m", "digest"])
                  .select("doc_id", "version", earlier.alias("starts")).where(F.size("starts") > 0)
                  .groupBy("doc_id", "version").agg(F.flatten(F.collect_list("starts")).alias("starts")), "repeated-windows")

    none = texts.where("shared IS NULL").select("doc_id", "text", F.lit(None).cast("array<int>").alias("starts"))
    some = texts.where("shared IS NOT NULL").join(starts, ["doc_id", "version"], "left").select("doc_id", "text", "starts")
    return none.union(some).mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, kept string")
