"""Which tokens of two tokenizers cover the same bytes of a text, and how often token pairs meet in a corpus.

Both tokenizers cut the same bytes. A byte offset where tokens of both end is
a common boundary; the common boundaries cut the two id lists into groups that
cover the same bytes. Within a group every token of one side is linked to every
token of the other.

Corpus-wide counts are worked out over chunks of documents: a chunk asks for
the count of each of its pairs once, however many of its documents hold the
pair, so that pairs found in nearly every text are no hot keys.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rosterline.llm.storage import keep

# The split of a byte-level BPE into words, as its published form gives it.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of text that make a chunk; a longer text is a chunk of its own. Texts tokenized in one call.
CHUNK_BYTES = 4 << 20
CALL = 64


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class Tokenizer:
    """``written`` has the bytes that every id writes, ``length`` their number."""

    written: list[bytes]
    length: np.ndarray

    def writes(self, ids: list[int], text: str) -> bool:
        """Whether the ids write the text, with a space before it."""
        return b"".join(map(self.written.__getitem__, ids)) == b" " + text.encode()


class BytePairs(Tokenizer):
    """A byte-level BPE from a tokenizer.json; special tokens in a text are plain text."""

    def __init__(self, file: str):
        import tiktoken

        model = json.loads(open(file, encoding="utf-8").read())
        letters = _byte_letters()
        special = {t["id"] for t in model["added_tokens"]}
        ids = {t: i for t, i in model["model"]["vocab"].items() if i not in special}
        merges = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
        if merges != sorted(merges):
            raise ValueError(f"{file}: ids do not follow the order of the merges")
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in ids.items()}
        self._encoding = tiktoken.Encoding(file, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.written = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.written[i] = token
        self.length = np.array(list(map(len, self.written)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + t) for t in texts]


class Pieces(Tokenizer):
    """A SentencePiece model, which puts a space before every text itself."""

    def __init__(self, file: str):
        from sentencepiece import SentencePieceProcessor

        self._model = sp = SentencePieceProcessor(model_file=file)
        self.written = [bytes([int(sp.id_to_piece(i)[3:-1], 16)]) if sp.is_byte(i) else
                        sp.id_to_piece(i).replace("▁", " ").encode() for i in range(sp.get_piece_size())]
        self.length = np.array(list(map(len, self.written)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def load(file: str) -> BytePairs | Pieces:
    """A tokenizer by its file: .json for byte-level BPE, .model for SentencePiece. Workers keep it between tasks."""
    return BytePairs(file) if file.endswith(".json") else Pieces(file)


def token_files(first: str | None, second: str | None) -> tuple[str, str]:
    """The given files, or byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    return (first or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
            second or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def boundaries(a: list[int], b: list[int], a_length: np.ndarray, b_length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before every common boundary, the start included."""
    a_at = dict(zip(np.cumsum(a_length[a]).tolist(), range(1, len(a) + 1)))
    b_at = dict(zip(np.cumsum(b_length[b]).tolist(), range(1, len(b) + 1)))
    common = sorted(a_at.keys() & b_at.keys())
    return tuple(np.fromiter(chain([0], map(at.__getitem__, common)), np.int64, len(common) + 1) for at in (a_at, b_at))


NOTHING = np.zeros(0, np.int64)
Aligned = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def aligned(texts: list[str | None], first: str, second: str) -> Iterator[Aligned]:
    """Ids and boundaries of both sides for every text.

    All four are empty for NULL and empty texts and for those that a tokenizer
    does not write back byte for byte.
    """
    one, two = load(first), load(second)
    for at in range(0, len(texts), CALL):
        part = [t or "" for t in texts[at:at + CALL]]
        for text, a, b in zip(part, one.encode(part), two.encode(part), strict=True):
            if text and one.writes(a, text) and two.writes(b, text):
                yield np.array(a, np.int64), np.array(b, np.int64), *boundaries(a, b, one.length, two.length)
            else:
                yield NOTHING, NOTHING, NOTHING, NOTHING


def groups(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """(doc_id, groups): every text's groups in order, each with the ids ``a`` and ``b`` of both tokenizers.

    ``docs`` needs doc_id and text. Texts without tokens, as in ``aligned``,
    have no groups. Rows are independent of each other.
    """
    files = token_files(first, second)
    kind = pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, CALL) for b in batches for at in range(0, b.num_rows, CALL)):
            found = [[{"a": a[i:k], "b": b[j:m]} for (i, k), (j, m) in zip(pairwise(p), pairwise(q), strict=True)]
                     for a, b, p, q in aligned(batch.column("text").to_pylist(), *files)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind))], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, groups array<struct<a: array<int>, b: array<int>>>")


@lru_cache(maxsize=1)
def _marked_names(size: int) -> list[str]:
    """Every id below ``size`` with a comma, then with a bar, then with a semicolon."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(size)]


def spelled_groups(a: np.ndarray, b: np.ndarray, p: np.ndarray, q: np.ndarray, size: int) -> str:
    """The groups as text, like ``12,7|9;4|4,31``, for ids below ``size``."""
    # each id goes behind those of its own side and of the other side's groups before it, the first side leading
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.repeat(q[:-1], np.diff(p))] = a
    order[np.arange(len(b)) + np.repeat(p[1:], np.diff(q))] = b
    order[p[1:] + q[:-1] - 1] += size
    order[p[1:] + q[1:] - 1] += 2 * size
    return "".join(map(_marked_names(size).__getitem__, order.tolist()))[:-1]


def links(a: np.ndarray, b: np.ndarray, p: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct linked id pairs of a text, as a * 2^32 + b, and on how many links each stands.

    A group of m and n tokens has m * n links. Large groups are counted by
    distinct id, so repetitive text without common boundaries costs little.
    """
    wide, high = np.diff(p), np.diff(q)
    size = wide * high
    large = np.flatnonzero(size > 256)
    size[large] = 0
    group = np.repeat(np.arange(len(size)), size)
    inside = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size)
    keys = [a[p[group] + inside // high[group]] << 32 | b[q[group] + inside % high[group]]]
    counts = [np.ones(len(group), np.int64)]
    for g in large:
        i, m = np.unique(a[p[g]:p[g + 1]], return_counts=True)
        j, n = np.unique(b[q[g]:q[g + 1]], return_counts=True)
        keys.append((i[:, None] << 32 | j).ravel())
        counts.append((m[:, None] * n).ravel())
    if not len(large):
        return np.unique(keys[0], return_counts=True)
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, at, np.concatenate(counts))
    return distinct, total


_DOCUMENT = ("chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, entry array<int>, "
             "entry_links array<long>, pairs_before long, pair array<long>, pair_docs array<long>")


def _chunk(number: int, ids: list[int | None], texts: list[str | None], files: tuple[str, str]) -> pa.RecordBatch:
    """One chunk's documents, a row each.

    The chunk's pairs are numbered as they turn up. A document has the numbers
    of its pairs in ``entry``, each on ``entry_links`` links. ``pair`` has the
    pairs that turn up in it first, numbered from ``pairs_before`` on, and
    ``pair_docs`` how many documents of the chunk hold them.
    """
    own: dict[str, list] = {k: [] for k in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
    size = max(len(load(f).written) for f in files)
    keys, counts = [NOTHING], [NOTHING]
    for a, b, p, q in aligned(texts, *files):
        pair, n = links(a, b, p, q) if len(a) else (NOTHING, NOTHING)
        keys.append(pair)
        counts.append(n)
        for name, value in (("n_a", len(a)), ("n_b", len(b)), ("n_groups", max(len(p) - 1, 0)), ("n_links", int(n.sum())),
                            ("groups_sha256", hashlib.sha256(spelled_groups(a, b, p, q, size).encode()).hexdigest() if len(a) else "")):
            own[name].append(value)
    pair, first, entry, docs = np.unique(np.concatenate(keys), return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(first)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    ends = np.cumsum([len(k) for k in keys])
    pair_ends = np.searchsorted(first[order], ends)

    def lists(cuts: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values))

    columns = {"chunk": np.full(len(ids), number), "doc_id": ids} | own | {
        "entry": lists(ends, place[entry]), "entry_links": lists(ends, np.concatenate(counts)),
        "pairs_before": pair_ends[:-1], "pair": lists(pair_ends, pair[order]), "pair_docs": lists(pair_ends, docs[order])}
    return pa.RecordBatch.from_arrays([
        v if isinstance(v, pa.Array) else pa.array(v, pa.string() if k == "groups_sha256" else pa.int64())
        for k, v in columns.items()], list(columns))


def _chunks(files: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids.append(i)
                texts.append(text)
                held += len(text or "") + 100
                if held >= CHUNK_BYTES:
                    yield _chunk(number, ids, texts, files)
                    number, ids, texts, held = number + 1, [], [], 0
        if ids:
            yield _chunk(number, ids, texts, files)

    return run


def _scored(documents: pa.Table, known: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts of a chunk's pairs over the links of each of its documents."""
    entry, n = (documents[k].combine_chunks().flatten().to_numpy() for k in ("entry", "entry_links"))
    ends = np.cumsum(np.concatenate([[0], pc.list_value_length(documents["entry"]).to_numpy()]))
    value = np.zeros((2, known.num_rows), np.int64)
    value[:, known["at"].to_numpy()] = known["best"].to_numpy(), known["documents"].to_numpy()
    best, total = (pa.array(np.diff(np.concatenate([[0], np.cumsum(n * v[entry])])[ends])) for v in value)
    return documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]).append_column(
        "n_best", best).append_column("count_sum", total)


def pair_counts(documents: DataFrame) -> DataFrame:
    """(pair, documents, best): in how many documents each pair is linked, and whether its first id has no better one."""
    each = documents.select(F.inline(F.arrays_zip("pair", "pair_docs"))).groupBy("pair").agg(F.sum("pair_docs").alias("documents"))
    # at most as many rows a first id as the second vocabulary has tokens
    most = F.max("documents").over(W.partitionBy(F.shiftright("pair", 32)))
    return each.withColumn("best", F.col("documents") == most)


def link_statistics(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """One row per document on how its tokens are linked, against the pair counts of the whole corpus.

    ``docs`` needs doc_id and text. Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links to a partner
    that no other partner of the first id beats in number of documents), count_sum (documents that hold the pair, summed
    over links) and groups_sha256 (digest of the groups as ``spelled_groups`` writes them). Documents without tokens have
    zeros and an empty digest. Repeated rows are documents of their own; a NULL id stays NULL. A text is handled whole, so
    a worker needs memory for the longest one.
    """
    files = token_files(first, second)
    documents = keep(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _chunks(files), _DOCUMENT), "token-links")
    asked = documents.select("chunk", "pairs_before", F.posexplode("pair").alias("nth", "pair"))
    known = asked.join(keep(pair_counts(documents), "pair-counts"), "pair").select(
        F.col("chunk").alias("asking"), (F.col("pairs_before") + F.col("nth")).alias("at"), "documents", "best")
    # a worker gets one chunk at a time, however many a task has
    return documents.drop("pairs_before", "pair", "pair_docs").groupBy("chunk").cogroup(known.groupBy("asking")).applyInArrow(
        _scored, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
