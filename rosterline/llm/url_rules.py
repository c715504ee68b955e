"""Allow and block lists for web addresses.

A rule names a host and a path. It fits the addresses of that host and all its
subdomains whose path starts with the rule's path. Of the rules that fit, the
longest decides: that with the longest host, then the longest path. So a block
entry can carve a section out of an allowed site, and the other way round.

The rules form a trie over the labels of the host from right to left, then
over the segments of the path, so that an address is judged in one walk
however many rules there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, str, str]
# Keys of a trie node beside labels and segments: where its paths begin, and rules by length and text of the next segment's start.
PATHS, ENDS = 0, 1
# Rules that are sent to every worker, about 500 bytes each there. Longer lists are joined instead.
MAX_BROADCAST = 500_000


def checked(rules: Iterable[Rule]) -> list[Rule]:
    """The rules with lower-case hosts; raises ``ValueError`` for a missing value, another verdict or a path without a slash."""
    out = []
    for host, path, verdict in rules:
        if not host or verdict not in ("allow", "block") or path is None or path and not path.startswith("/"):
            raise ValueError(f"not a rule: {(host, path, verdict)}")
        out.append((host.lower(), path, verdict))
    return out


def build_trie(rules: Iterable[Rule]) -> dict:
    """Nested dictionaries; of two rules for the same host and path, one that blocks wins."""
    root: dict = {}
    for host, path, verdict in rules:
        node = root
        for label in reversed(host.split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(PATHS, {})
        *segments, start = path.split("/")
        for segment in segments:
            node = node.setdefault(segment, {})
        ends = node.setdefault(ENDS, {}).setdefault(len(start), {})
        if ends.get(start, ("", ""))[1] != "block":
            ends[start] = (host + path, verdict)
    return root


def find_rule(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The longest rule that fits, as (host and path, verdict)."""
    found, node, parts = None, trie, path.split("/")
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        at = node.get(PATHS)
        for part in parts:
            if at is None:
                break
            # below a longer host or path, so what fits here is better than what was found before
            for n, ends in sorted(at.get(ENDS, {}).items()):
                found = ends.get(part[:n], found)
            at = at.get(part)
    return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first :// and the path, A-Z in lower case, and the path without query and fragment.

    Both are empty for NULL and where there is no ://. A port stays part of the host.
    """
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, form, n), F.lit("")) for n in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _walked(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    trie = rows.sparkSession.sparkContext.broadcast(build_trie(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [find_rule(trie.value, host, path) or (None, None)
                     for host, path in zip(b.column("host").to_pylist(), b.column("path").to_pylist(), strict=True)]
            columns = [pa.array([f[k] for f in found], pa.string()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*b.columns, *columns], [*b.schema.names, "rule", "verdict"])

    return rows.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")


def _joined(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """The same by a join on every host that an address lies below; each distinct address is looked up once."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    places = rows.select("host", "path").distinct().select("host", "path", F.explode(above).alias("_host"))
    rules = rules.select(F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("verdict").alias("_verdict"))
    order = F.struct(F.length("_host").alias("host"), F.length("_path").alias("path"), F.col("_verdict").alias("verdict"))
    best = places.join(rules, "_host").where(F.startswith("path", "_path")).groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("_host", "_path").alias("rule"), F.col("_verdict").alias("verdict")), order).alias("best"))
    return rows.join(best, ["host", "path"], "left").select("page_id", "host", "path", "best.rule", "best.verdict")


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", max_broadcast: int = MAX_BROADCAST) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page, by the rules (host, path, verdict).

    ``pages`` needs page_id and url; other columns are left out. ``rule`` is the deciding rule, like ``example.com/en/``;
    where none fits, among them pages without an address, it is NULL and the verdict is ``default``. Repeated pages are
    judged each on their own. Up to ``max_broadcast`` rules are sent to the workers; more are joined, with the same result.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    listed = rules.select("host", "path", "verdict").limit(max_broadcast + 1).collect()
    if len(listed) <= max_broadcast:
        out = _walked(rows, checked(map(tuple, listed)))
    else:
        out = _joined(rows, rules.withColumn("host", F.lower("host")))
    return out.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
