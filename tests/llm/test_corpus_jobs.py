"""Corpus jobs against brute force, round trips and held-out accuracy, on small tables built here.

All texts, pages and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm import packing, quality
from tablewright.llm.components import component_roots
from tablewright.llm.decontaminate import contaminated
from tablewright.llm.html_text import extract_text, page_blocks
from tablewright.llm.lines import remove_repeated_lines
from tablewright.llm.neighbours import nearest_neighbours
from tablewright.llm.packing import document_pieces, pack_pieces, plan_sequences
from tablewright.llm.quality import score_documents
from tablewright.llm.repeats import remove_repeats, sort_suffixes
from tablewright.llm.shards import kd_shards
from tablewright.llm.simhash import near_duplicates
from tablewright.llm.token_files import decode_ranks, encode_ranks, read_token_files, token_ids, token_positions, write_token_files
from tablewright.llm.tokens import WordTokenizer, load_tokenizer
from tablewright.session import fresh_path

SCHEMA = "doc_id long, text string, lang string, source string, node string, fp string, word string"
WORDS = [a + b + c for a in ("ka", "lo", "mi", "nu", "té") for b in ("ra", "si", "to", "ve", "") for c in ("n", "s", "k", "l")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Plain, copied, nearly copied, repeated, odd, empty, null and very long texts."""
    rng = random.Random(5)
    made: list[str | None] = [sentence(rng, rng.randint(1, 120)) + "\n" + sentence(rng, 20) for _ in range(60)]
    made += made[:10] + [t.replace(" ", "  ", 1) for t in made[10:15]] + [t + " " + sentence(rng, 2) for t in made[15:25]]
    made += [None, "", " ", "\n\n", "!?", "É" * 300, "ab" * 400, sentence(rng, 9000), made[3] * 3, made[59] + "\0" + made[58]]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "xx", f"s{i % 3}", "n", "f", "w") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_components_match_all_pairs(docs, texts, empty):
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    prints = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            root[i] = min(root[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{prints[i]:016x}", root[i]) for i in texts}
    assert near_duplicates(empty).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (200, 201)]
    got = {r["node"]: r["root"] for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 160)}, 201: 200}


def test_repeated_strings_match_brute_force(docs, texts, empty):
    length = 60
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[k : k + length] for t in raw.values() for k in range(len(t) - length + 1))
    want = {}
    for i, t in raw.items():
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        want[i] = bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), len([x for x in gone.split(b"\0") if x])
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in remove_repeats(docs, length).collect()}
    assert got == want
    assert remove_repeats(empty).count() == 0


def test_documents_of_one_key_lose_their_own_repeats(spark):
    a, b = sentence(random.Random(1), 40), sentence(random.Random(2), 40)
    rows = [(1, a), (1, "short"), (None, b + "!"), (None, b), (2, "alone " + a), (3, "same"), (3, "same")]
    got = remove_repeats(spark.createDataFrame(rows, "doc int, text string"), 60, "doc")
    left = sorted((r["doc"] or 0, bytes(r["kept"]).decode()) for r in got.collect())
    assert left == [(0, ""), (0, "!"), (1, ""), (1, "short"), (2, "alone "), (3, "same"), (3, "same")]


def test_suffixes_are_sorted():
    text = bytes(random.Random(1).choice(b"aab\xc3") for _ in range(700)) * 2 + b"\0"
    order = sort_suffixes(np.frombuffer(text, np.uint8), 48)
    assert sorted(order.tolist()) == list(range(len(text)))
    starts = [text[i : i + 48] for i in order]
    assert starts == sorted(starts)


def test_similar_lines_match_brute_force(docs, texts, empty):
    want, earlier = {}, []
    for i, t in texts.items():
        kept = []
        for line in (t or "").split("\n"):
            words = re.findall(r"(?:[a-z0-9]|[^\x00-\x7f])+", line.lower())
            found = set(words)
            if not words or not any(len(found & e) >= 0.8 * len(found | e) - 1e-12 for e in earlier):
                kept.append(line)
            if words:
                earlier.append(found)
        want[i] = None if t is None else "\n".join(kept)
    got = remove_repeated_lines(docs)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want
    assert got.columns == [*docs.columns, "removed_lines"]
    assert remove_repeated_lines(empty).count() == 0


def test_copies_of_short_lines_go(spark):
    rows = [(1, "Read more\n東京は日本の首都です\none two three four\n--"), (2, "read more!\nRead less\n東京は日本の首都です\n--"), (3, "one two three four five\none two three")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in got.collect()} == {1: (rows[0][1], 0), 2: ("Read less\n--", 2), 3: ("one two three", 1)}


def test_lines_of_repeated_keys_and_clashing_columns(spark):
    rows = [(1, "one two\nthree four", 7, 8, 9), (1, "five six\none two", 7, 8, 9), (None, "nine", 7, 8, 9), (2, "nine\nten", 7, 8, 9), (2, "nine\nten", 7, 8, 9)]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc long, text string, gone int, left int, given int"), key="doc")
    assert got.columns == ["doc", "text", "gone", "left", "given", "removed_lines"]
    found = [(r["doc"], r["removed_lines"], r["gone"] + r["left"] + r["given"]) for r in got.collect()]
    assert sorted(found, key=str) == [(1, 0, 24), (1, 1, 24), (2, 1, 24), (2, 1, 24), (None, 0, 24)]


def test_leaks_survive_substituted_words(spark, docs, empty):
    rng = random.Random(8)
    items = [(i, sentence(rng, 30)) for i in range(5)] + [(5, None), (6, "too short"), (7, "")]
    changed = items[1][1].split()
    changed[14] = changed[25] = "other"
    planted = [(900, f"Before, {items[0][1].upper()}! After."), (901, "x " + " ".join(changed)), (902, " ".join(items[2][1].split()[:9])), (903, None)]
    more = spark.createDataFrame(planted, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated(docs.select("doc_id", "text").union(more), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["n_words"], r["n_equal"]) for r in found} == {(900, 0, 30, 30), (901, 1, 30, 28)}
    assert contaminated(empty, benchmark).count() == contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_leaks_are_found_wherever_words_differ(spark):
    rng = random.Random(9)
    item = sentence(rng, 40).split()
    places = [(13, c) for c in combinations(range(13), 2)] + [(n, rng.sample(range(n), k)) for n, k in ((16, 3), (21, 4)) for _ in range(60)]
    rows = []
    for i, (n, changed) in enumerate(places):
        passage = ["other" if k in changed else w for k, w in enumerate(item[10 : 10 + n])]
        rows.append((i, " ".join(["before", "it", *passage, "after", "it"])))
    rows.append((1000, " ".join(["before", "it", *item[10:20], "after", "it"])))  # 10 of 13 words are too few
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r["doc_id"] for r in found.collect()} == set(range(len(places)))


def test_items_shorter_than_a_seed_are_found(spark):
    items = {n: [f"w{n}x{k}" for k in range(n)] for n in range(1, 13)}
    rows, want = [], set()
    for n, words in items.items():
        for differ in range(4):
            for out in combinations(range(n), differ):
                rows.append((len(rows), " ".join(["so", *("other" if k in out else w for k, w in enumerate(words)), "it is"])))
                if 5 * (n - differ) > 4 * n:
                    want.add((len(rows) - 1, n))
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_encode_like_whole_texts(name):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "The", "'s", "É", "́", "\x85", " ", "1", "2.", "!!", "<|endoftext|>", "ß", " tion", "_"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(3000)]
    ours = load_tokenizer(name)
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    want = [np.array(x.ids, "<u4").tobytes() for x in theirs.encode_batch(made, add_special_tokens=False)]
    assert ours.encode(made) == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_recurring_words_are_encoded_once_however_many_rare_ones_pass(name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ours, theirs, learned = WordTokenizer(path, keep=50), Tokenizer.from_file(path), Counter()
    learn = ours._learn
    monkeypatch.setattr(ours, "_learn", lambda words: (learned.update(words), learn(words)))
    rare = iter(WORDS)
    for _ in range(8):
        text = "So common, every time.\nNext LINE\n\nthen \n" + " ".join(next(rare) for _ in range(12)) + " common, every\nNext time"
        assert np.frombuffer(ours.encode([text])[0], "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids
    assert learned["common,"] == learned["every"] == 1


def test_packing_leaves_no_words_in_memory(monkeypatch, docs):
    ours, tasks = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []
    monkeypatch.setattr(packing, "load_tokenizer", lambda *_: ours)
    monkeypatch.setattr(type(docs), "mapInArrow", lambda rows, run, form: tasks.append(run))
    packing.document_pieces(docs, "word_bpe_49k.json")
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["some words, some more", None]})
    sizes = [tasks[0](iter([batch])) for _ in range(2)]
    sizes = [[n for out in task for n in out.column("length").to_pylist()] for task in sizes]
    assert sizes[0] == sizes[1] and sizes[0][0] > 1 == sizes[0][1]
    assert not ours._known and not ours._again and not ours._units


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_beside_line_breaks_share_the_ids_of_other_words(name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ours, theirs, asked = WordTokenizer(path), Tokenizer.from_file(path), Counter()
    learn = ours._learn
    monkeypatch.setattr(ours, "_learn", lambda words: (asked.update(words), learn(words)))
    # Made-up lines: every pair of words meets at a line break, which must not make a new word of each pair.
    texts = ["\n".join(f"{a} {b}" for b in WORDS[:12]) + "\n\n" for a in WORDS[:12]] + ["", " ", "a  ", "b \u201cc\u201d\u2003d\n"]
    assert [np.frombuffer(x, "<u4").tolist() for x in ours.encode(texts)] == [theirs.encode(t, add_special_tokens=False).ids for t in texts]
    assert sum(asked.values()) < 30


def test_token_files_round_trip(spark, docs, texts, empty):
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], np.uint32)
    for n in range(len(ranks) + 1):
        assert decode_ranks(*encode_ranks(ranks[:n]), n).tolist() == ranks[:n].tolist()
    ids = token_ids(docs, "byte_bpe_50k.json")
    folder = fresh_path(spark, "tokens")
    write_token_files(ids, folder)
    back = read_token_files(spark, folder)
    wanted = {r["doc_id"]: bytes(r["ids"]) for r in ids.collect()}
    assert {r["doc_id"]: bytes(r["ids"]) for r in back.collect()} == wanted
    start = 0
    for r in token_positions(spark, folder).orderBy("doc_id").collect():
        ids = wanted[r["doc_id"]]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids) // 4, zlib.crc32(ids))
        start += r["n_tokens"]
    write_token_files(token_ids(empty, "byte_bpe_50k.json"), f"{folder}-none")
    assert read_token_files(spark, f"{folder}-none").count() == 0


def test_packing_fills_sequences_without_gaps(docs, empty):
    rows = pack_pieces(document_pieces(docs, "word_bpe_49k.json", 256), 256).orderBy("sequence_id", "offset").collect()
    ends: Counter = Counter()
    for r in rows:
        assert r["offset"] == ends[r["sequence_id"]] and len(r["ids"]) == 4 * r["length"]
        ends[r["sequence_id"]] += r["length"]
    plain: list[int] = []  # room left in each sequence when the longest pieces are placed first
    for n in sorted((r["length"] for r in rows), reverse=True):
        room = min((x for x in plain if x >= n), default=None)
        if room is not None:
            plain.remove(room)
        plain.append((256 if room is None else room) - n)
    assert max(ends.values()) <= 256 and len(ends) <= len(plain)
    assert pack_pieces(document_pieces(empty, "word_bpe_49k.json")).count() == 0
    again = pack_pieces(pack_pieces(document_pieces(docs, "word_bpe_49k.json", 256), 256).withColumn("number", F.lit("x")), 256)
    assert again.columns == ["doc_id", "piece", "start", "length", "ids", "number", "sequence_id", "offset"]
    assert again.count() == len(rows)
    exact = plan_sequences({7: 4, 2: 2, 1: 4, 3: 2}, 10)
    assert (exact["sequence"] + exact["times"]).max() == 5  # 42 ids


def test_shards_have_equal_bytes(docs, texts, empty):
    small = docs.where(F.coalesce(F.length("text"), F.lit(0)) < 1000)
    rows = kd_shards(small, 4).collect()
    totals, slots = Counter(), {}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
        totals[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == small.count() and max(totals.values()) - min(totals.values()) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert kd_shards(empty).count() == 0


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 12)) + 3 * rng.normal(size=(6, 12))[rng.integers(0, 6, 1500)]
    x[100:140] = x[100]
    odd = [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (5003, [None] * 12), (5004, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest_neighbours(rows, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 1500, 20):
        score = (x * x[q]).sum(axis=1)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -score))[:10]) & set(found[q]))
    assert sorted(found) == list(range(0, 1500, 20)) and hits >= 0.9 * 10 * len(found)
    assert nearest_neighbours(rows.limit(0), F.lit(True)).count() == 0


def test_main_text_by_markup_and_by_host(spark):
    page = '<nav>Menu</nav><div class="ad">Buy</div><article><h1>A &amp; B</h1><p>One <b>two</b><br>three<p> four </article><footer>x'
    assert page_blocks(page) == (["A & B", "One two three", "four"], True)
    shared = "<div>all rights of this site stay with its owners for ever</div>"
    plain = [f"<div>only page {i} says {sentence(random.Random(i), 12)}</div>{shared}" for i in range(4)]
    rows = [(i, f"http://one.example/{i}", h) for i, h in enumerate([*plain, page, None, "", "<script>if (a < b) {}"])]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == re.sub("<div>|</div>.*", "", plain[i]) for i in range(4))
    assert [got[i] for i in range(4, 8)] == ["A & B\n\nOne two three\n\nfour", "", "", ""]


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar">{}<div class="sidebar">Tags</div></body>',
    '<html class="no-ads"><main class="with-comments">{}</main></html>',
    '<div class="content with-sidebar">{}<div class="sidebar">Tags</div></div><div class="related"><article>Other</article></div>',
    '<form id="page"><main><div class="has-share">{}</div><div id="comments"><article>Nice!</article><article>Yes</article></div></main></form>',
])
def test_names_do_not_hide_the_article(page):
    article = '<article class="post with-comments"><p>The whole story.</p><div class="share">Send</div></article>'
    assert page_blocks(page.format(article)) == (["The whole story."], True)


def test_names_that_only_mention_a_sidebar_hide_nothing():
    page = (
        '<div class="page with-sidebar"><article>Short story.<div class="related-work">Earlier work</div>'
        '<ul class="social-history"><li>1901</ul><div class="site-footer">Legal</div></article></div><p>A much longer text stands after it.</p>'
    )
    assert page_blocks(page) == (["Short story.", "Earlier work", "1901"], True)


def test_teasers_do_not_replace_the_text():
    page = '<div>All of the text is here.</div><aside><article>Other</article></aside>'
    assert page_blocks(page) == (["All of the text is here."], False)


def test_two_pages_of_a_large_host_share_a_notice(spark):
    notice = lambda i: f"<div>notice {i} stands on two pages of a very large site</div>"
    rows = []
    for i in range(9000):
        own = " ".join(f"w{i}x{k}" for k in range(9))
        rows.append((i, f"http://one.example/{i}", f"<div>{own}</div>" + (notice(i // 300) if i % 300 < 2 else "")))
    rows.append((9000, "http://two.example/", notice(0)))  # the only such page of its host
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == 9001 and [i for i, t in got.items() if "notice" in t] == [9000]


def test_quality_on_documents_not_seen(spark, empty):
    rng = random.Random(4)
    rows = []
    for i in range(900):
        kind = i % 5
        text = sentence(rng, 40) + (" awfulword" if kind == 3 else "")
        rows.append((i, text.upper() + "!!! $$$" if kind == 4 else text, "xx", "s", int(kind < 3)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, fine int")
    labels = table.where("doc_id < 600").select("doc_id", "fine")
    got = {r["document"]["doc_id"]: r["keep"] for r in score_documents(table, labels, F.col("fine") == 1, rounds=1).collect()}
    right = sum(got[r[0]] == bool(r[4]) for r in rows[600:])
    assert len(got) == 900 and right >= 0.95 * 300
    assert score_documents(table, labels.where("fine = 1"), F.col("fine") == 1).where("keep").count() == 900
    assert score_documents(empty, labels, F.col("fine") == 1).count() == 0


def test_views_exchange_all_unlabelled_documents(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i, sentence(rng, 20) + " awfulword" * (i % 2), "xx", f"s{i % 2}", i % 2) for i in range(500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, fine int")
    seen = []
    for name in ("fit_text", "fit_meta"):
        fit = getattr(quality, name)
        counted = lambda rows, label, fit=fit: seen.append((label, rows.where(f"{label} is not null").count())) or fit(rows, label)
        monkeypatch.setattr(quality, name, counted)
    quality.cotrain(table, table.where("doc_id < 200"), F.col("fine") == 1, rounds=1, sample_rows=100)
    fitted_on = seen[0][1]
    assert 0 < fitted_on < 100
    # 400 documents count as unlabelled, and each view is sure of all of them.
    assert seen == [("good", fitted_on), ("good", fitted_on), ("for_text", fitted_on + 400), ("for_meta", fitted_on + 400)]


def test_quality_of_odd_rows(spark):
    rng = random.Random(8)
    rows = [(i % 150, sentence(rng, 30) + " awfulword" * (i % 2), "xx", "s", i % 2) for i in range(300)]
    rows += [(900, None, None, None, None), (901, "", "xx", "s", None), (902, "awfulword " * 50_000, "xx", "s", None), (None, "a", "b", "c", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, bad int").withColumn("view", F.lit(1))
    labels = table.where("doc_id < 150").select("doc_id", "bad", F.lit(1).alias("good"))
    got = score_documents(table, labels, F.col("bad") == 0).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    assert {r["document"]["doc_id"] for r in got} == {r[0] for r in rows}
    assert not next(r["keep"] for r in got if r["document"]["doc_id"] == 902)
