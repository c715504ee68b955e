"""Finds faults in conversations and repairs their structure with the cheapest edits.

A repaired conversation has an optional system turn, then user and assistant in
turn, ending with the assistant; or no turn at all. Every row is kept, given
another role or deleted, and empty turns may be inserted. The edits are a path
through a lattice: one step a row, and at each step what the next role may be.

Conversations may be of any length. Their rows are put in order over all tasks
and cut into blocks; each block is searched on its own for every way to enter
and leave it, and the blocks of a conversation are then chained by these costs.
Texts are only read again for the repaired rows.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain as chain_rows
from itertools import pairwise, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.storage import keep
from rosterline.llm.text import SPACES, whole
from rosterline.operators.relational import null_safe_join

# Where a repaired conversation can stand: before its first turn, or after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Rows that are searched as one block.
BLOCK = 1024

Node = tuple[int, int]
Way = tuple[int, str]


def _steps(rows: str, node: Node) -> Iterator[tuple[Node, int, str]]:
    """The edits possible at a node (rows done, state), as (next node, cost, initial).

    ``rows`` has one letter each: the role's initial (s, u, a, or o for others), in upper case for a truncated text,
    and x for a row that must go. Turns are inserted before a row, or after the last one.
    """
    at, state = node
    for role in "ua":
        if (state, role) in NEXT:
            yield (at, NEXT[state, role]), INSERT, "I"
    if at == len(rows):
        return
    letter = rows[at]
    yield (at + 1, state), DELETE, "D"
    if letter != "x":
        more = TRUNCATED * letter.isupper()
        if (state, letter.lower()) in NEXT:
            yield (at + 1, NEXT[state, letter.lower()]), more, "K"
        for role in "ua":
            if (state, role) in NEXT:
                yield (at + 1, NEXT[state, role]), REROLE + more, "R"


@lru_cache(maxsize=50_000)
def cheapest(rows: str, entry: int, leave: tuple[int, ...], last: bool = True) -> Way | None:
    """The cheapest edits from ``entry`` to one of the states ``leave`` as (cost, initials); the first in ASCII order on ties.

    Two searches by cost run towards each other, from the first row and from the last. Where a step joins what both have
    settled, it completes a way. They stop when no way of the same cost can be left, and of all completed ones the least
    initials win. Costs follow from the initials, so no initials of equal cost begin with one another, and the least way
    consists of the least ways to and from each of its nodes. Without ``last``, nothing is inserted after the last row,
    as that is left to the next block.
    """
    size = len(rows)
    ahead: dict[Node, list[tuple[Node, int, str]]] = {}
    back: dict[Node, list[tuple[Node, int, str]]] = {}
    for node in product(range(size + 1), range(4)):
        ahead[node] = [] if node[0] == size and not last else list(_steps(rows, node))
        for other, cost, letter in ahead[node]:
            back.setdefault(other, []).append((node, cost, letter))
    # (cost, rows passed, initials, node): free steps pass a row, so a node is settled after all that lead to it at its cost
    fronts = [[(0, 0, "", (0, entry))], [(0, 0, "", (size, state)) for state in leave]]
    settled: tuple[dict[Node, Way], dict[Node, Way]] = ({}, {})
    best: Way | None = min(((0, "") for state in leave if not size and state == entry), default=None)
    while all(fronts) and (best is None or fronts[0][0][0] + fronts[1][0][0] <= best[0]):
        side = fronts[0][0][0] > fronts[1][0][0]
        cost, passed, initials, node = heapq.heappop(fronts[side])
        if node in settled[side]:
            continue
        settled[side][node] = (cost, initials)
        for other, more, letter in (back if side else ahead).get(node, ()):
            longer = letter + initials if side else initials + letter
            heapq.heappush(fronts[side], (cost + more, passed + (letter != "I"), longer, other))
            met = settled[not side].get(other)
            if met:
                way = (cost + more + met[0], met[1] + longer if side else longer + met[1])
                best = way if best is None else min(best, way)
    return best


def chain(ways: list[dict[tuple[int, int], Way]]) -> Way:
    """The cheapest edits of a conversation from those of its blocks by (entry, exit)."""
    ahead = [{state: 0 for state in COMPLETE}]
    for found in reversed(ways):
        rest = ahead[-1]
        costs = {entry: min((w[0] + rest[leave] for (e, leave), w in found.items() if e == entry and leave in rest), default=None)
                 for entry in range(4)}
        ahead.append({entry: cost for entry, cost in costs.items() if cost is not None})
    ahead.reverse()
    state, edits = START, []
    for found, rest in zip(ways, ahead[1:], strict=True):
        _, initials, state = min((w[0] + rest[leave], w[1], leave) for (e, leave), w in found.items()
                                 if e == state and leave in rest)
        edits.append(initials)
    return ahead[0][START], "".join(edits)


def _text_columns(rows: DataFrame) -> DataFrame:
    role, text = whole(F.col("role").cast("string")), whole(F.col("text").cast("string"))
    # what two rows must share to be copies; it also orders rows of the same turn and role
    same = F.md5(F.concat(F.length(role), F.lit(":"), role, text))
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
                       same.alias("same"))


def _letter(role: Column, text: Column) -> Column:
    """The row's letter in ``_steps``, as far as the row alone tells."""
    end = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    initial = F.when(F.left(role, F.lit(1)).isin("s", "u", "a"), F.left(role, F.lit(1))).otherwise("o")
    return F.when(end == "", "x").when(end.isin(".", "!", "?"), initial).otherwise(F.upper(initial))


def _in_order(rows: DataFrame, block: int) -> DataFrame:
    """Every row's letter, role initial and place in the order of all conversations; b marks blank rows, d copies."""
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "same", "_n"]
    facts = rows.select("conv_id", "turn", "role", "same", _letter(F.col("role"), F.col("text")).alias("letter"),
                        F.monotonically_increasing_id().alias("_n"))  # spreads copies of one row
    placed = keep(facts.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "turn", F.rpad(F.left("role", F.lit(1)), 1, " ").alias("initial"), "same", "letter",
        F.monotonically_increasing_id().alias("place")), "conversation-rows")
    first = placed.groupBy("conv_id", "same").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    marked = F.when(F.col("letter") == "x", "b").when(F.col("first").isNull(), "d").otherwise(F.col("letter"))
    return placed.join(first, "place", "left").select(
        "conv_id", "turn", "initial", "place", marked.alias("letter"), F.expr(f"place div {block}").alias("block"))


def _illegal(initials: str) -> int:
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, pairwise(initials)))


_SEARCHED = ("conv_id long, block long, initials string, illegal long, "
             "ways array<struct<entry: int, leave: int, cost: long, edits: string>>")


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits of every block for each way in and out, and the block's first and last role initial."""
    kind = pa.list_(pa.struct([("entry", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
    for b in batches:
        out = []
        for letters, first, last in zip(*(b.column(c).to_pylist() for c in ("letters", "first", "last")), strict=True):
            rows = letters.replace("b", "x").replace("d", "x")
            pairs = product([START] if first else range(4), [COMPLETE] if last else [(state,) for state in range(4)])
            ways = [(entry, leave[0], cheapest(rows, entry, leave, last)) for entry, leave in pairs]
            out.append([{"entry": entry, "leave": leave, "cost": way[0], "edits": way[1]} for entry, leave, way in ways if way])
        initials = b.column("initials").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [b.column("conv_id"), b.column("block"), pa.array([i[0] + i[-1] for i in initials]),
             pa.array(map(_illegal, initials), pa.int64()), pa.array(out, kind)], ["conv_id", "block", "initials", "illegal", "ways"])


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        costs, audits, illegal = [], [], []
        for blocks in b.column("blocks").to_pylist():
            cost, audit = chain([{(w["entry"], w["leave"]): (w["cost"], w["edits"]) for w in x["ways"]} for x in blocks])
            costs.append(cost)
            audits.append(audit)
            between = sum(_illegal(x["initials"][1] + y["initials"][0]) for x, y in pairwise(blocks))
            illegal.append(between + sum(x["illegal"] for x in blocks))
        yield pa.RecordBatch.from_arrays([b.column("conv_id"), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()),
                                          pa.array(audits, pa.string())], ["conv_id", "illegal", "cost", "audit"])


def _audited(rows: DataFrame, block: int) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) of rows from ``_text_columns``."""
    placed = keep(_in_order(rows, block), "conversation-faults")
    letter = F.col("letter")
    turns = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = placed.groupBy("conv_id").agg(
        F.coalesce(turns, F.lit(0)).alias("gaps"), F.count_if(letter == "b").alias("blank"),
        F.count_if(letter == "d").alias("duplicate"), F.count_if(letter.isin("S", "U", "A", "O")).alias("truncated"),
        F.min("block").alias("_first"), F.max("block").alias("_last"))
    sorted_rows = F.array_sort(F.collect_list(F.struct("place", "letter", "initial")))  # at most ``block`` rows
    blocks = placed.groupBy("conv_id", "block").agg(sorted_rows.alias("rows")).select(
        "conv_id", "block", F.array_join("rows.letter", "").alias("letters"), F.array_join("rows.initial", "").alias("initials"))
    placed_blocks = null_safe_join(blocks, faults.select("conv_id", "_first", "_last"), ["conv_id"]).select(
        "conv_id", "block", "letters", "initials", (F.col("block") == F.col("_first")).alias("first"),
        (F.col("block") == F.col("_last")).alias("last"))
    chained = placed_blocks.mapInArrow(_searched, _SEARCHED).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("block", "initials", "illegal", "ways"))).alias("blocks")).mapInArrow(
        _chained, "conv_id long, illegal long, cost long, audit string")
    return null_safe_join(faults.drop("_first", "_last"), chained, ["conv_id"])


def _turns(rows: Iterator[tuple[int | None, int, str, str]]) -> Iterator[tuple[int | None, str | None, str]]:
    """Apply edits to sorted rows (conv_id, kind, role, text), each conversation led by its audit as a row of kind 0.

    Yields (conv_id, role, text): first with role None for the conversation itself, then its repaired turns. A last one
    with role None marks the end.
    """
    conv_id, edits, state = None, iter(""), START
    for row_id, kind, role, text in chain_rows(rows, [(None, 0, "", "")]):
        for letter in edits:
            if letter == "D":
                break
            role_now = role if letter == "K" else "assistant" if state == USER else "user"
            state = NEXT[state, role_now[0]]
            yield conv_id, role_now, "" if letter == "I" else text
            if letter != "I":
                break
        if kind == 0:
            conv_id, edits, state = row_id, iter(text), START
            yield conv_id, None, ""


def _edited(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """Rows in order, each conversation led by its audit. A task reads them as a stream, however long a conversation is."""
    lead = audits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                         F.col("audit").alias("text"), F.lit("").alias("same"))
    body = rows.select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text", "same")
    return lead.unionByName(body).repartition("conv_id").sortWithinPartitions(
        "conv_id", "kind", F.col("turn").asc_nulls_first(), "role", "same").select("conv_id", "kind", "role", "text")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int, str, str]]:
    for b in batches:
        yield from zip(*(b.column(c).to_pylist() for c in ("conv_id", "kind", "role", "text")), strict=True)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, number, out = ["conv_id", "turn", "role", "text"], 0, []
    for conv_id, role, text in _turns(_read(batches)):
        number = 0 if role is None else number + 1
        if role is not None:
            out.append((conv_id, number - 1, role, text))
        if out and (len(out) == BLOCK or role is None):
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(
                zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)], names)
            out = []


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_id, digest, between = None, None, b""
    for row_id, role, text in _turns(_read(batches)):
        if role is not None:
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
            continue
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])],
                                             ["conv_id", "repaired_sha256"])
        conv_id, digest, between = row_id, hashlib.sha256(), b""


def repair(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """The repaired conversations as (conv_id, turn, role, text), turns numbered from 0.

    See ``audit`` for what is repaired. A conversation of which nothing is left has no row.
    """
    rows = _text_columns(conversations)
    return _edited(rows, _audited(rows, block)).mapInArrow(_numbered, "conv_id long, turn long, role string, text string")


def audit(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per conversation on its faults and its cheapest repair.

    ``conversations`` needs conv_id, turn, role and text; rows are taken by turn (NULL first), then by role and a digest of
    the text. Returns conv_id, gaps (turn numbers missing), blank, duplicate and truncated (rows by first fault: no text, a
    role and text seen before, an end without . ! or ?), illegal (neighbours out of turn), cost, audit (one initial per edit:
    Keep, Rerole, Delete, Insert) and repaired_sha256, the digest of the repaired turns as role:text lines.

    NULL roles and texts count as empty, NULL turns are no gaps, and rows without conv_id form one conversation. Blank rows
    and copies are always deleted. A conversation's initials and its digest are single values, made in one task; that
    takes some bytes of memory a row and no texts.
    """
    rows = _text_columns(conversations)
    found = keep(_audited(rows, block), "conversation-audits")
    return null_safe_join(found, _edited(rows, found).mapInArrow(_digests, "conv_id long, repaired_sha256 string"), ["conv_id"])
