"""Every text operator on small rows made up for the tests, against a plain count or an exact round trip."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rosterline.llm import exact_dedup, html_text, mixing, personal_data, pieces, quality_rules, sharding, simhash
from rosterline.llm import substring_dedup, warc
from rosterline.llm.components import connected
from rosterline.llm.storage import new_folder

PROSE = "the cat sat on the mat and it was not a dog but a fox that ran to the old mill by the river with us"
# Made up for the tests: odd white space, empty and NULL texts, copies, near copies, a long repetitive text, no ASCII.
TEXTS = [
    PROSE, PROSE, PROSE + " again", PROSE.replace(" ", "  "), None, "", " \t\n", "é à ü ▁ 汉字", "one", "A b\nA b\n\nA b",
    "x y z " * 3000, "\x0bedge\x0c\r\n", PROSE.upper(), "*** ### $$$ %%% " * 5, "start " + PROSE + " end " + PROSE,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Two rows repeat an id with its text; extra columns have names that the operators use themselves."""
    rows = [(n * 3 + 1, t, ["b", None, "a"][n % 3], "x", 1, True) for n, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, digest string, size int, kept boolean")


@pytest.fixture(scope="module")
def texts():
    return {n * 3 + 1: t for n, t in enumerate(TEXTS)}


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    index = exact_dedup.fresh_index(spark)
    for df in (quality_rules.judge(none), exact_dedup.deduplicate(none, index), simhash.near_duplicates(none),
               mixing.mix(none), sharding.assign_shards(none), personal_data.find_personal_data(none),
               substring_dedup.remove_repeats(none)):
        assert df.count() == 0


def test_quality_counts_equal_a_plain_count(docs, texts):
    for i, r in by_id(quality_rules.judge(docs)).items():
        w, lines = words(texts[i]), [x for x in (texts[i] or "").split("\n") if words(x)]
        windows = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(5)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", texts[i] or ""))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))


def test_exact_copies_meet_their_first_document_also_in_later_batches(spark, docs, texts):
    index = exact_dedup.fresh_index(spark)
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for _ in range(2):
        got = by_id(exact_dedup.deduplicate(docs, index))
        assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in got.items()} == want
    later = docs.select((F.col("doc_id") + 1000).alias("doc_id"), "text")
    assert exact_dedup.deduplicate(later, index).where("kept").count() == 0


def test_simhash_groups_equal_all_pairs(docs, texts):
    prints = {}
    for i, t in texts.items():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        h = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]), 42) for k in range(max(len(w) - 2, 1))] if w else [0]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    reach = {i: {j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3} for i in prints}
    for _ in prints:
        reach = {i: set().union(*(reach[j] for j in r)) for i, r in reach.items()}
    got = by_id(simhash.near_duplicates(docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", min(reach[i])) for i in prints}


def test_cells_of_a_large_key_still_link_everything(spark, monkeypatch):
    """Fingerprints one bit apart in a chain, with room for few of them in a cell."""
    monkeypatch.setattr(simhash, "CELL", 6)
    chain = spark.createDataFrame([((1 << n) - 1, n) for n in range(40)], "fp long, rep long")
    assert {r.component for r in connected(simhash.near_links(chain, 1)).collect()} == {0}


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 7).cast("int")).alias("text"),
        F.when(F.col("id") % 3 > 0, F.lit("big")).when(F.col("id") % 2 == 0, "small").alias("source"))
    first = mixing.mix(docs).collect()
    assert sorted(first) == sorted(mixing.mix(docs).collect())
    total = sum(r["size"] for r in first)
    targets = {r.source: (r.target, r.source_size) for r in first}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        assert target <= 2 * size and abs(sum(r.taken for r in first if r.source == source) - target) <= 6
    assert all(r.taken <= 2 * r["size"] for r in first)


def test_shards_have_gapless_slots_and_grow_into_the_new_one(spark):
    got = sharding.assign_shards(spark.range(5000).select(F.col("id").alias("doc_id"), F.lit(None).alias("text")), 24).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0.02 < sum(r.grown_shard == 24 for r in got) / len(got) < 0.06


def test_repeated_passages_go_from_later_documents_only(docs, texts):
    seen, want = set(), {}
    for i, t in texts.items():
        w = words(t)
        windows = [tuple(w[k:k + 13]) for k in range(len(w) - 12)]
        gone = {k + j for k, x in enumerate(windows) if x in seen for j in range(13)}
        seen.update(windows)
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = by_id(substring_dedup.remove_repeats(docs))
    assert {i: (r.n_words, r.n_removed, r.kept) for i, r in got.items()} == want


def test_personal_data_and_the_words_that_give_it_away(spark):
    """Made-up addresses and numbers; "zanzibar" stands only beside one of them."""
    rows = [f"mail ann@example.org in zanzibar today {n}" for n in range(6)] + [f"mail us today in town {n}" for n in range(40)] + [
        "a@b.c_d@e.f 1.2.3.4.5 256.1.1.1 +1 (168) 555-5254", "4501042323994846 or 4501042323994847", "x" * 50_000, None]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    spans = {r.doc_id: [(s.kind, rows[r.doc_id][s.start:s.end]) for s in r.spans] for r in found.collect()}
    assert spans[0] == [("email", "ann@example.org"), ("term", "zanzibar")]
    assert spans[46] == [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("phone", "+1 (168) 555-5254")]
    assert spans[47] == [("card", "4501042323994846")] and not spans[10] and not spans[48] and not spans[49]
    clean = by_id(personal_data.sanitise(docs, found))
    assert clean[0].text == "mail [email] in  today 0" and clean[10].text == rows[10]


def test_telling_words_count_at_any_distance_and_are_masked_everywhere(spark):
    """Made-up rows: "Zanzibar" is far from the address and also stands without it; "pemba" only in copies of one text."""
    gap = " and so on" * 9
    rows = [f"{n} ann@example.org{gap} Zanzibar, zanzibar" for n in range(30)] + ["é zanzibar alone"] + [
        f"{n} and so on" for n in range(900)] + ["bob@example.net in pemba"] * 9
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, rows[r.doc_id][s.start:s.end]) for s in r.spans]
             for r in personal_data.find_personal_data(docs).collect()}
    assert spans[0] == [("email", "ann@example.org"), ("term", "Zanzibar"), ("term", "zanzibar")]
    assert spans[30] == [("term", "zanzibar")] and not spans[31]
    assert spans[len(rows) - 1] == [("email", "bob@example.net")]


def test_words_that_give_away_what_single_addresses_share(spark):
    """Made-up addresses that occur once each; "pemba" goes with their domain, and every other text has an IP address."""
    rows = [f"write to {c}{c}@example.org about pemba" for c in "abcdefgh"] + [
        f"from 10.{n % 250}.{n // 250}.7 word{'abcdefghij'[n // 2 % 10] * 3}" if n % 2 else f"nothing {n}" for n in range(600)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    spans = {r.doc_id: {rows[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "term"}
             for r in personal_data.find_personal_data(docs).collect()}
    assert all("pemba" in spans[n] for n in range(8)) and not spans[8]


def test_segmentations_decode_exactly_and_are_the_best(spark, docs):
    vocab = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def every(unit):
        if not unit:
            return [(0.0, ())]
        edges = [(n, *vocab.pieces[unit[:n]]) for n in range(1, len(unit) + 1) if vocab.pieces.get(unit[:n])]
        if not any(n == 1 for n, *_ in edges):
            edges.append((1, *vocab.spelled(unit[0])))
        return [(s + t, a + b) for n, s, a in edges for t, b in every(unit[n:])]

    for unit in ("▁the", "▁hello", "字x", "."):
        want = sorted(every(unit), reverse=True)
        got = pieces.n_best(unit, vocab, 5)
        assert [s for s, _ in got] == pytest.approx([s for s, _ in want[:5]]) and {i for _, i in got} <= {i for _, i in want}
        ids, score, loss = pieces.best_and_loss(unit, vocab)
        assert (score, ids) in want and score == pytest.approx(want[0][0])
        assert loss == (pytest.approx(want[0][0] - want[1][0]) if len(want) > 1 else float("inf"))
    four = pieces.segment(docs).collect()
    assert all(r.exact for r in four) and len(four) == len(TEXTS)
    assert all(s.pieces is not None for r in four for s in r.segmentations)
    assert all(len({tuple(s.pieces) for s in r.segmentations}) == len(r.segmentations) for r in four)
    assert max(len(r.segmentations) for r in four) == 4
    two = pieces.encode(docs, vocab, n=2, spelled=2).select("text", F.explode("segmentations").alias("s")).select("text", "s.*")
    assert pieces.decode(two, vocab).where("decoded <> coalesce(text, '')").count() == 0


def test_segmentations_of_whole_texts_are_the_best_of_all():
    """Every way to cut short texts, their units put together, against what is found; also after forgetting everything."""
    vocab = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = pieces.Words(vocab)
    short = ["the cat", "a b c\nd", "", "x² ½.", "1,5 ok ok", "▁ é"]
    for _ in range(2):
        found = pieces.encode_texts(short, words, 4)
        scores = iter(found.score)
        for text, count in zip(short, found.count, strict=True):
            units = pieces.UNIT.findall(pieces.SPACE + text.replace(pieces.SPACE, pieces.OWN_MARK).replace(" ", pieces.SPACE)) if text else []
            every = [0.0]
            for unit in units:
                every = [a + b for a in every for b, _ in pieces.n_best(unit, vocab, 50)]
            assert [next(scores) for _ in range(count)] == pytest.approx(sorted(every, reverse=True)[:4])
        words.forget()


def test_archives_round_trip_and_open_elsewhere(spark):
    pages = spark.createDataFrame([(1, "http://a/é", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "u", "")],
                                  "page_id long, url string, html string")
    folder = new_folder(spark, "archive-test")
    warc.write_archives(pages, folder)
    got = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert all(r.verified for r in got.values())
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in got.items()} == {
        "<urn:page:1>": ("revisit", "<urn:page:2>", 9), "<urn:page:2>": ("response", None, 9),
        "<urn:page:3>": ("revisit", "<urn:page:4>", 0), "<urn:page:4>": ("response", None, 0)}
    record = warc.record(7, "u", b"body", None, "2026-01-01T00:00:00Z")
    assert gzip.decompress(record * 2).count(b"WARC/1.1\r\n") == 2
    assert [b[-4:] for _, b in warc.read_records(io.BytesIO(record * 2))] == [b"body", b"body"]
    with pytest.raises(warc.ArchiveError):
        list(warc.read_records(io.BytesIO(record[:-9])))


def test_main_text_of_pages_with_and_without_an_article():
    menu = '<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies on this site and it is for you</div>'
    body = f"<h1>A title</h1><p><b>{PROSE}<br><p>Short &amp; sweet.</p><ul><li><a href='x'>see this</a></li></ul>"
    comments = f'<section id="comments"><p>{PROSE}</p></section><footer>&copy; us</footer>'
    want = f"A title\n{PROSE}\nShort & sweet."
    assert html_text.main_text(f"<body>{menu}<article>{body}</article>{comments}") == want
    assert html_text.main_text(f"<body>{menu}<div>{body}</div>{comments}") == want
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<script>var t='</p>'</script>") == ""


@pytest.mark.parametrize("opening, closing", [
    ('<article class="post category-social-media">', "</article>"), ('<article class="post tag-search">', "</article>"),
    ('<div class="content-sidebar-wrap">', "</div>"), ('<div class="content-sidebar-wrap"><article>', "</article></div>")])
def test_a_word_in_a_class_does_not_remove_an_article(opening, closing):
    article = f"<h1>A title</h1><p>{PROSE}</p><p>{PROSE} too</p>"
    beside = f'<div class="sidebar"><p>Short one</p></div><div id="comments"><article class="comment"><p>{PROSE}</article></div>'
    assert html_text.main_text(f"<body>{opening}{article}{closing}{beside}") == f"A title\n{PROSE}\n{PROSE} too"


def test_fingerprint_of_a_text_longer_than_a_block(monkeypatch):
    text = " ".join(map(str, np.arange(500)))
    whole = simhash.fingerprint(text, 3)
    monkeypatch.setattr(simhash, "BLOCK", 7)
    assert simhash.fingerprint(text, 3) == whole


def test_texts_that_share_an_id_are_cut_each_on_its_own(spark):
    other = "in this house we have many books that were written by people who lived far away"
    rows = [(1, PROSE), (2, other), (2, "start " + PROSE), (2, None), (3, other + " and more")]
    got = sorted(tuple(r) for r in substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    m, n = len(words(PROSE)), len(words(other))
    assert got == sorted([(1, m, 0, PROSE), (2, n, 0, other), (2, m + 1, m, "start"), (2, 0, 0, ""), (3, n + 2, n, "and more")])


def test_pages_that_share_an_id_are_archived_each_once(spark):
    folder = new_folder(spark, "repeated-pages")
    rows = [(1, "u", "same"), (1, "u", "other"), (2, "u", "same"), (2, "u", "same")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = Counter((r.record_id, r.record_type) for r in warc.read_archives(spark, folder).collect())
    assert got == {("<urn:page:1>", "revisit"): 1, ("<urn:page:1>", "response"): 1, ("<urn:page:2>", "response"): 2}


def test_elements_inside_a_sentence_do_not_end_it(spark):
    html = "<article><p>One <svg><path d='x'/><title>icon</title></svg>long <button>Copy</button>sentence<script>f()</script>.</p><p>Two.</p></article>"
    page = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    assert html_text.extract(page).first().text == "One long sentence.\nTwo."
