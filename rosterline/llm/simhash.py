"""Near-duplicate groups by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in a few bits are linked, and every
document gets the smallest id that links can reach. Equal fingerprints are
folded first, so copies cost nothing further. Two fingerprints within k bits
agree on at least two of k + 2 bit blocks; each pair of blocks makes a key, and
only fingerprints sharing a key can link. Inside a key, a table of Hamming
distances to reference fingerprints (pivots) discards pairs: by the triangle
inequality, two fingerprints within k bits have distances to any pivot that
differ by at most k. The XOR verifies the survivors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.components import connected
from rosterline.llm.storage import keep

SEED = 42
PIVOTS = 8
# Fingerprints that one cell compares at most; a larger key is dealt to several cells.
CELL = 20_000
# Shingles hashed at a time, which bounds the memory that a long text takes.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A to Z are lower-cased, words are split at white space and joined by one
    space. A bit is set if over half of the shingles' XXH64 hashes have it.
    Fewer words than a shingle make one shingle; no word at all gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - shingle + 1, 1)
    ends = ends[min(shingle, len(words)) - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at:min(at + BLOCK, n)].tolist(), ends[at:at + BLOCK].tolist(), strict=True)
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fp) for every row; ``fp`` holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = pa.array([fingerprint(t, shingle) for t in b.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), fps], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fp long")


def _links(fps: np.ndarray, reps: np.ndarray, bits: int, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Connect the fingerprints of one cell: (member, smallest member it is connected with), others left out.

    Grows one component at a time. Each member found looks only at rows that no
    component has yet, first through the distance table, then by XOR.
    """
    table = np.bitwise_count(fps[None, :] ^ pivots[:, None]).astype(np.int8)
    left = np.argsort(reps, kind="stable")
    members, roots = [], []
    while len(left) > 1:
        root, left, queue = left[0], left[1:], [left[0]]
        while queue and len(left):
            at = queue.pop()
            near = left
            for distances in table:
                near = near[np.abs(distances[near] - distances[at]) <= bits]
                if not len(near):
                    break
            near = near[np.bitwise_count(fps[near] ^ fps[at]) <= bits]
            if len(near):
                left = left[~np.isin(left, near, assume_unique=True)]
                queue.extend(near.tolist())
                members.append(reps[near])
                roots.append(np.full(len(near), reps[root]))
    none = np.empty(0, np.int64)
    return np.concatenate([none, *members]), np.concatenate([none, *roots])


def _cell_links(bits: int):
    pivots = np.array([xxhash.xxh64_intdigest(bytes([i]), SEED) for i in range(PIVOTS)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cells arrive one after the other, sorted; a cell may go over several batches."""
        held: list[pa.RecordBatch] = []

        def done(b: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            cell, fps, reps = (b.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            cuts = np.flatnonzero(cell[1:] != cell[:-1]) + 1
            found = [_links(f.view(np.uint64), r, bits, pivots) for f, r in
                     zip(np.split(fps, cuts), np.split(reps, cuts), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([x[i] for x in found])) for i in (0, 1)],
                                             names=["a", "b"])

        for b in batches:
            if not b.num_rows:
                continue
            cell = b.column(0)
            last = cell[b.num_rows - 1]
            cut = int(np.searchsorted(cell.to_numpy(zero_copy_only=False), last.as_py()))
            if cut or (held and held[-1].column(0)[0] != last):
                whole = pa.Table.from_batches([*held, b.slice(0, cut)]).combine_chunks()
                yield from (x for part in whole.to_batches() for x in done(part))
                held = []
            held.append(b.slice(cut))
        if held:
            yield from (x for part in pa.Table.from_batches(held).combine_chunks().to_batches() for x in done(part))

    return run


def near_links(nodes: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect all nodes (fp, rep) within ``bits`` bits; fewer than one per node and key."""
    blocks = bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in range(blocks)]
    signed = [(x - (1 << 64) if x >> 63 else x) for x in (masks[i] | masks[j] for i, j in combinations(range(blocks), 2))]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    keyed = nodes.select("fp", "rep", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / (CELL // 2))
    mine = F.pmod(F.xxhash64("fp"), parts)
    # Every two parts of a large key meet in one cell; a key of one part is one cell.
    cells = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda other: F.when(
        parts == 1, F.col("key")).otherwise(F.xxhash64("key", F.least(mine, other), F.greatest(mine, other))))
    members = keyed.join(shared, "key").select(F.explode(cells).alias("cell"), "fp", "rep")
    return members.repartition("cell").sortWithinPartitions("cell").mapInArrow(_cell_links(bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id (smallest doc_id links reach).

    Texts without a word share the fingerprint zero and are linked like any
    others. NULL text counts as empty. A NULL id is never a component's id
    unless nothing else is in it; rows that repeat an id are one document.
    """
    rows = keep(fingerprints(docs, shingle), "fingerprints")
    nodes = keep(rows.groupBy("fp").agg(F.min("doc_id").alias("rep")), "fingerprint-nodes")
    groups = connected(near_links(nodes.where("rep IS NOT NULL"), bits))
    named = nodes.join(groups, nodes["rep"] == groups["node"], "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id"))
    return rows.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                         "component_id")
