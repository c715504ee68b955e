"""SentencePiece encoding with the N best segmentations, and exact decoding.

A text is a lattice of vocabulary pieces. A forward Viterbi pass scores the
best way to reach every position; these scores are exact estimates for an A*
search that walks backward from the end, so it yields segmentations from best
to worst and touches little else. No piece goes over a word's start or a line
break, so the lattice falls apart there: words are searched on their own, each
distinct word once, and the best segmentations of the whole text are put
together from theirs.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Stands for a text's own "▁", which is spelled in bytes so that decoding can tell it from a space. No UTF-8 text has it.
OWN_MARK = "\udfff"
# Superscripts and fractions are no letters here, as pieces join them with signs.
LETTER = r"[^\W\d_²³¹¼½¾]"
# A line break, or spaces with the letters or the other characters that follow.
UNIT = re.compile(f"\n|{SPACE}*{LETTER}+|{SPACE}*(?:(?!{LETTER})[^{SPACE}\n])+|{SPACE}+")
# Bytes that a worker's knowledge of words may take, and texts that it turns into one batch.
REMEMBERED = 180 << 20
BATCH = 200


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Pieces as (log-probability, ids), with None for what only begins a piece; and the ids that stand for bytes."""

    pieces: dict[str, tuple[float, tuple[int, ...]] | None]
    byte_ids: tuple[int, ...]
    name: str

    def spelled(self, character: str) -> tuple[float, tuple[int, ...]]:
        """A character outside the vocabulary in single bytes, each scored below every piece."""
        raw = character.replace(OWN_MARK, SPACE).encode()
        return -2 * math.log(len(self.pieces)) * len(raw), tuple(self.byte_ids[b] for b in raw)


@lru_cache(maxsize=4)
def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    Unigram models score their pieces by log-probability. BPE models only rank
    them; a rank r is read as a Zipf frequency, -log(r + 10).
    """
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=model_file)
    pieces, byte_ids = {}, {}
    for i in range(sp.get_piece_size()):
        name = sp.id_to_piece(i)
        if sp.is_byte(i):
            byte_ids[int(name[3:-1], 16)] = i
        elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
            pieces[name] = (i, sp.get_score(i))
    if len(byte_ids) < 256:
        raise ValueError(f"{model_file} has no byte fallback, so texts could not be decoded exactly")
    across = [p for p in pieces if len(UNIT.findall(p)) != 1]
    if across:
        raise ValueError(f"{model_file} has pieces that go over a word's end, so words cannot be searched on their own: {across[:5]}")
    scores = [s for _, s in pieces.values()]
    if all(s == int(s) for s in scores):
        pieces = {p: (i, -math.log(10 - s)) for p, (i, s) in pieces.items()}
    known: dict[str, tuple[float, tuple[int, ...]] | None] = {p[:k]: None for p in pieces for k in range(1, len(p))}
    known.update({p: (s, (i,)) for p, (i, s) in pieces.items()})
    return Vocabulary(known, tuple(byte_ids[b] for b in range(256)), model_file)


_NOTHING = object()


def lattice(unit: str, vocab: Vocabulary) -> tuple[list[float], list[list[tuple[int, float, tuple[int, ...]]]]]:
    """Forward Viterbi pass: the best score to reach every position, and the pieces (start, score, ids) that end there."""
    find, end = vocab.pieces.get, len(unit)
    reach = [-math.inf] * (end + 1)
    reach[0] = 0.0
    into: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in reach]
    for s, character in enumerate(unit):
        so_far = reach[s]
        if not find(character):
            score, ids = vocab.spelled(character)
            into[s + 1].append((s, score, ids))
            reach[s + 1] = max(reach[s + 1], so_far + score)
        for e in range(s + 1, end + 1):
            piece = find(unit[s:e], _NOTHING)
            if piece:
                if piece is _NOTHING:
                    break
                score, ids = piece
                into[e].append((s, score, ids))
                if so_far + score > reach[e]:
                    reach[e] = so_far + score
    return reach, into


def n_best(unit: str, vocab: Vocabulary, n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` best segmentations of a word as (score, ids), best first; ties in a fixed order."""
    reach, into = lattice(unit, vocab)
    # From the end: (-(score so far + exact best score of the rest), order, position, score so far, ids as linked pairs).
    queue, order, out = [(-reach[-1], 0, len(unit), 0.0, None)], 1, []
    while queue and len(out) < n:
        negative, _, at, score, tail = heapq.heappop(queue)
        if at == 0:
            ids = []
            while tail:
                ids += tail[0]
                tail = tail[1]
            out.append((-negative, tuple(ids)))
            continue
        for s, gain, own in into[at]:
            heapq.heappush(queue, (-(reach[s] + score + gain), order, s, score + gain, (own, tail)))
            order += 1
    return out


def best_and_loss(unit: str, vocab: Vocabulary) -> tuple[tuple[int, ...], float, float]:
    """Ids and score of the best segmentation, and how much less the second-best scores.

    This is the start of the search in ``n_best``. Its estimates are exact, so
    the first way out needs no queue, and the best of the ways passed by on it
    is the second-best segmentation's score, though not yet its pieces.
    """
    reach, into = lattice(unit, vocab)
    at, score, second, picked = len(unit), 0.0, -math.inf, []
    while at:
        best = -math.inf
        for edge in into[at]:
            total = reach[edge[0]] + score + edge[1]
            if total > best:
                best, total, step = total, best, edge
            if total > second:
                second = total
        at, gain, ids = step
        score += gain
        picked.append(ids)
    return tuple(i for ids in reversed(picked) for i in ids), reach[-1], max(reach[-1] - second, 0.0)


class Words(dict):
    """What a worker knows of words: word to number, and by number the ids, score and loss of a segmentation.

    The loss says how much less the word's second-best segmentation scores.
    Further segmentations that were searched for have numbers of their own.
    """

    def __init__(self, vocab: Vocabulary):
        super().__init__()
        self.vocab = vocab
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids, self.end = np.zeros(1 << 16, np.int32), np.zeros(1 << 14, np.int64)
        self.score, self.loss = np.zeros(1 << 14), np.zeros(1 << 14)
        self.known, self.text_bytes = 0, 0
        self.further: dict[int, list[tuple[float, int]]] = {}

    def make_room(self) -> None:
        """Forget all words once they take more than ``REMEMBERED`` bytes. Not while their numbers are in use."""
        if self.text_bytes + self.ids.nbytes + 3 * self.end.nbytes > REMEMBERED:
            self.forget()

    def add(self, ids: tuple[int, ...], score: float, loss: float) -> int:
        number, self.known = self.known + 1, self.known + 1
        if self.known >= len(self.end):
            self.end, self.score, self.loss = (np.concatenate([v, np.zeros_like(v)]) for v in (self.end, self.score, self.loss))
        start = int(self.end[number - 1])
        end = start + len(ids)
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.int32)])
        self.ids[start:end] = ids
        self.end[number], self.score[number], self.loss[number] = end, score, loss
        return number

    def __missing__(self, unit: str) -> int:
        self.text_bytes += sys.getsizeof(unit) + 120
        self[unit] = number = self.add(*best_and_loss(unit, self.vocab))
        return number

    def ways(self, unit: str, n: int) -> list[tuple[float, int]]:
        """The ``n`` best segmentations of a word as (how much less than the best they score, number)."""
        number = self[unit]
        found = self.further.get(number, [])
        if len(found) < n:
            own, best = tuple(self.ids[self.end[number - 1]:self.end[number]].tolist()), float(self.score[number])
            others = [way for way in n_best(unit, self.vocab, n) if way[1] != own][:n - 1]
            found = [(0.0, number), *((max(best - score, 0.0), self.add(ids, score, 0.0)) for score, ids in others)]
            self.further[number] = found + [(math.inf, number)] * (n - len(found))
            self.text_bytes += 200 * n
        return self.further[number][:n]

    def spelled(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these segmentations in a row, and where each ends."""
        start = self.end[numbers - 1]
        size = self.end[numbers] - start
        ends = np.cumsum(size)
        return self.ids[np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)], ends


_words: dict[str, Words] = {}


def remembered_words(vocab: Vocabulary) -> Words:
    """The words that this process knows, kept from task to task for one vocabulary at a time."""
    if vocab.name not in _words:
        _words.clear()
        _words[vocab.name] = Words(vocab)
    return _words[vocab.name]


def cheapest_changes(loss: np.ndarray, n: int) -> list[int]:
    """Where the ``n`` smallest losses stand, the first ones on ties."""
    if len(loss) > 4 * n:
        bound = np.partition(loss, n - 1)[n - 1]
        places = np.flatnonzero(loss <= bound)
        return places[np.argsort(loss[places], kind="stable")[:n]].tolist()
    return np.argsort(loss, kind="stable")[:n].tolist()


@dataclass
class Encoded:
    """Segmentations of several texts: ``count`` of each text; score and end in ``ids`` of each segmentation."""

    count: list[int]
    score: list[float]
    end: np.ndarray
    ids: np.ndarray

    def arrow(self, spelled: int) -> pa.ListArray:
        """Lists of (score, pieces), with NULL pieces beyond the first ``spelled`` of each text."""
        rank = np.concatenate([np.arange(c) for c in self.count]) if self.count else np.zeros(0, int)
        size = np.diff(self.end, prepend=0)
        shown = np.repeat(rank < spelled, size)
        ends = np.concatenate([[0], np.cumsum(np.where(rank < spelled, size, 0))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(self.ids[shown]), mask=pa.array(rank >= spelled))
        each = pa.StructArray.from_arrays([pa.array(self.score, pa.float64()), lists], names=["score", "pieces"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(self.count)]).astype(np.int32)), each)


def encode_texts(texts: list[str], words: Words, n: int) -> Encoded:
    """The ``n`` best segmentations of every text, best first.

    A segmentation among the n best changes only words whose second-best
    segmentation is among the n - 1 that cost least, so only those are combined.
    """
    words.make_room()
    units = [UNIT.findall(SPACE + t.replace(SPACE, OWN_MARK).replace(" ", SPACE)) if t else [] for t in texts]
    bounds = np.cumsum([0, *map(len, units)]).tolist()
    numbers = np.fromiter(map(words.__getitem__, chain.from_iterable(units)), np.int64, bounds[-1])
    score, loss = words.score[numbers], words.loss[numbers]
    rows, count, scores = [], [], []
    for own, start, end in zip(units, bounds, bounds[1:]):
        total, mixes = float(score[start:end].sum()), [(0.0, ())]
        for i in cheapest_changes(loss[start:end], n - 1) if n > 1 else ():
            ways = words.ways(own[i], n)
            mixes = heapq.nsmallest(n, [(less + more, (*picks, (i, rank, way))) for less, picks in mixes
                                        for rank, (more, way) in enumerate(ways) if more < math.inf])
        for k, (less, picks) in enumerate(mixes):
            row = numbers[start:end]
            if k:  # the first changes nothing
                row = row.copy()
                for i, _, way in picks:
                    row[i] = way
            rows.append(row)
            scores.append(total - less)
        count.append(len(mixes))
    ids, ends = words.spelled(np.concatenate(rows) if rows else numbers)
    return Encoded(count, scores, np.concatenate([[0], ends])[np.cumsum(list(map(len, rows)), dtype=np.int64)], ids)


def piece_bytes(vocab: Vocabulary) -> pa.Array:
    """What every id writes; nothing for control ids."""
    written = {p[1][0]: name.replace(SPACE, " ").encode() for name, p in vocab.pieces.items() if p}
    written |= {i: bytes([b]) for b, i in enumerate(vocab.byte_ids)}
    return pa.array([written.get(i, b"") for i in range(max(written) + 1)], pa.large_binary())


def written_texts(ids: np.ndarray, ends: np.ndarray, written: pa.Array) -> list[bytes]:
    """The texts in UTF-8 that lists of ids write, without the space that encoding puts before the first word."""
    each = written.take(pa.array(ids))
    if not len(each):
        return [b""] * len(ends)
    _, offsets, data = each.buffers()
    places = np.frombuffer(offsets, np.int64)[np.concatenate([[0], ends])].tolist()
    return [bytes(data[start + 1:end]) if end > start else b"" for start, end in zip(places, places[1:])]


def encode(docs: DataFrame, vocab: Vocabulary, n: int = 4, spelled: int = 1) -> DataFrame:
    """(doc_id, text, segmentations): the ``n`` best segmentations of every text, best first.

    ``segmentations`` is an array of (score, pieces); ``pieces`` is NULL beyond
    the first ``spelled``. NULL and empty texts have one segmentation without
    pieces. Rows are independent, so repeated rows give repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = remembered_words(vocab)
        for b in (b.slice(at, BATCH) for b in batches for at in range(0, b.num_rows, BATCH)):
            found = encode_texts([t or "" for t in b.column("text").to_pylist()], words, n)
            yield pa.RecordBatch.from_arrays([*b.columns, found.arrow(spelled)], names=["doc_id", "text", "s"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, text string, s array<struct<score: double, pieces: array<int>>>").withColumnRenamed(
        "s", "segmentations")


def decode(encoded: DataFrame, vocab: Vocabulary, column: str = "pieces") -> DataFrame:
    """Append ``decoded``, the text that the ids in ``column`` write; NULL ids give NULL.

    Decoding gives back exactly the text that was encoded, white space and
    characters outside the vocabulary included.
    """
    written = piece_bytes(vocab)
    schema = encoded.schema.simpleString()[7:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (b.slice(at, BATCH) for b in batches for at in range(0, b.num_rows, BATCH)):
            lists = b.column(column)
            ends = np.cumsum([len(x) if x is not None else 0 for x in lists.to_pylist()], dtype=np.int64)
            texts = written_texts(lists.flatten().to_numpy(zero_copy_only=False), ends, written)
            decoded = [t.decode("utf-8", "replace") if known else None for t, known in zip(texts, lists.is_valid().to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(decoded, pa.string())], names=[*b.schema.names, "decoded"])

    return encoded.mapInArrow(run, f"{schema},decoded:string")


def segment(docs: DataFrame, model_file: str | None = None, spelled: int = 4) -> DataFrame:
    """Encode every text and decode it again: (doc_id, n_pieces, exact, segmentations).

    ``segmentations`` has the four best as (score, pieces), best first;
    ``pieces`` is NULL beyond the first ``spelled``. ``n_pieces`` counts those of
    the best. ``exact`` says whether all four decode to the text. NULL and empty
    texts have one segmentation without pieces; of a very long text, all four are
    in memory at once. ``model_file`` defaults to piece_bpe_32k.model in the
    folder that the environment variable TOKENIZER_DIR names. It is read on the
    driver only.
    """
    vocab = load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    written = piece_bytes(vocab)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode and decode a text in one place, so that it need not travel again to be compared."""
        words = remembered_words(vocab)
        for b in (b.slice(at, BATCH) for b in batches for at in range(0, b.num_rows, BATCH)):
            texts = [t or "" for t in b.column("text").to_pylist()]
            found = encode_texts(texts, words, 4)
            back = iter(written_texts(found.ids, found.end, written))
            exact = [all([next(back) == raw for _ in range(n)]) for raw, n in zip(map(str.encode, texts), found.count, strict=True)]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(exact), found.arrow(spelled)],
                                             names=["doc_id", "exact", "segmentations"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, exact boolean, segmentations array<struct<score: double, pieces: array<int>>>").select(
        "doc_id", F.size(F.col("segmentations")[0]["pieces"]).alias("n_pieces"), "exact", "segmentations")
