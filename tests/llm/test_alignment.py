"""Links between the tokens of two tokenizers, against a plain count of all pairs. The texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rosterline.llm import alignment

TEXTS = [
    "The cat sat on the mat, and the dog didn't.", "The cat sat on the mat, and the dog didn't.", None, "", " ", "x", "  two  spaces\n\n\tand tabs ",
    "<|endoftext|> is plain text here, and so is <s>", "▁ is not a space", "汉字 und Füße, naïve café 🙂🙂", "ab" * 3000, "=" * 5000 + "!",
    "word " * 4000, "\x00\x01\x7f",
]


def spans(ids, written):
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + len(written(i))))
        at += len(written(i))
    return out


@pytest.fixture(scope="module")
def plain():
    """Per text: ids of both sides, groups and a count of linked id pairs, found without any shared code."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)}

    def first(i):
        return bytes(letters[c] for c in one.id_to_token(i))

    def second(i):
        name = two.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if two.is_byte(i) else name.replace("▁", " ").encode()

    out = []
    for text in TEXTS:
        a = spans(one.encode(" " + (text or ""), add_special_tokens=False).ids, first)
        b = spans(two.encode(text or ""), second)
        raw = (" " + (text or "")).encode()
        if not text or b"".join(first(i) for i, *_ in a) != raw or b"".join(second(i) for i, *_ in b) != raw:
            out.append(([], [], [], Counter()))
            continue
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [([i for i, s, e in a if lo <= s and e <= hi], [i for i, s, e in b if lo <= s and e <= hi])
                  for lo, hi in zip([0, *ends], ends)] if len(ends) < 300 else None
        if groups is None:  # the same, in one pass
            cut = np.searchsorted(ends, [s for _, s, _ in a], side="right"), np.searchsorted(ends, [s for _, s, _ in b], side="right")
            groups = [([], []) for _ in ends]
            for side, tokens in enumerate((a, b)):
                for (i, *_), g in zip(tokens, cut[side]):
                    groups[g][side].append(i)
        pairs = Counter()
        for x, y in groups:
            for i, m in Counter(x).items():
                for j, n in Counter(y).items():
                    pairs[i, j] += m * n
        out.append((a, b, groups, pairs))
    return out


def test_statistics_equal_a_plain_count(spark, plain):
    docs = spark.createDataFrame([(n, t, "x", 1) for n, t in enumerate(TEXTS)], "doc_id long, text string, pair string, chunk int")
    documents = Counter(pair for *_, pairs in plain for pair in pairs)
    most = defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    got = {r.doc_id: r for r in alignment.link_statistics(docs.repartition(3)).collect()}
    assert sorted(got) == list(range(len(TEXTS))) and any(p[0] for p in plain) and not plain[8][0]
    for n, (a, b, groups, pairs) in enumerate(plain):
        spelled = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        want = (len(a), len(b), len(groups), sum(pairs.values()), sum(k for p, k in pairs.items() if documents[p] == most[p[0]]),
                sum(k * documents[p] for p, k in pairs.items()), hashlib.sha256(spelled.encode()).hexdigest() if a else "")
        r = got[n]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == want, TEXTS[n]


def test_groups_hold_all_ids_in_order(spark, plain):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in alignment.groups(docs).collect():
        assert [(g.a, g.b) for g in r.groups] == [(list(x), list(y)) for x, y in plain[r.doc_id][2]]


def test_large_groups_count_as_small_ones_do():
    """One group of 40 x 30 tokens, counted by distinct id, beside one that is expanded."""
    rng = np.random.default_rng(7)
    a, b = rng.integers(0, 9, 42), rng.integers(0, 9, 33)
    p, q = np.array([0, 40, 42]), np.array([0, 30, 33])
    want = Counter((int(i), int(j)) for lo in (0, 1) for i in a[p[lo]:p[lo + 1]] for j in b[q[lo]:q[lo + 1]])
    keys, counts = alignment.links(a, b, p, q)
    assert {(int(k) >> 32, int(k) & 0xFFFFFFFF): int(n) for k, n in zip(keys, counts)} == want


def test_missing_and_repeated_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a text"), (1, "a text"), (1, "another"), (1, None)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_a, r.count_sum) for r in alignment.link_statistics(docs).collect()))
    assert [g[0] for g in got] == [0, 1, 1, 1] and got[0][1:] == got[3][1:] and got[1][1] == 0
    assert alignment.link_statistics(docs.limit(0)).count() == 0


def test_a_row_is_as_long_as_its_text(spark):
    """Documents are written one by one, however many are counted together."""
    files = alignment.token_files(None, None)
    texts = [*TEXTS, "The cat sat on the mat, and the cat slept."]
    rows = alignment._chunk(7, list(range(len(texts))), texts, files).to_pylist()
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    seen = []
    for r, (a, b, p, q) in zip(rows, alignment.aligned(texts, *files), strict=True):
        own = alignment.links(a, b, p, q)[0].tolist() if len(a) else []
        assert r["pairs_before"] == len(seen) and set(r["pair"]) == set(own) - set(seen)
        seen += r["pair"]
        assert [seen[i] for i in r["entry"]] == own and len(r["entry_links"]) == len(own)
    assert len(seen) == len(set(seen)) and sum(n for r in rows for n in r["pair_docs"]) == sum(len(r["entry"]) for r in rows)
