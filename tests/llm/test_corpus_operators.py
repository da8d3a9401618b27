"""Corpus operators against brute force, round trips and held-out accuracy, on made-up texts."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sheetlake.llm import (decontaminate, fingerprints, huffman, language, lmscore, neardup, packing,
                           tokenstore, toxicity, urlfilter, webarchive)
from sheetlake.llm.alignment import band_distance
from sheetlake.llm.textbuf import text_blocks
from sheetlake.llm.tokenize import WordEncoder
from tests.conftest import data_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DOCS = "doc_id long, text string"
# Columns named like the operators' own, to show that they don't clash.
EXTRA = "key string, id long, part int, word string, hash int, text2 string"
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(1)
    texts = [None, "", " \n ", "one", "one", "!!! ???", "Été à Köln, naïve 日本", _words(rng, 30_000),
             "a\r\n\r\nb", "x" * 50_000, _words(rng, 40), _words(rng, 400)]
    rows = [(i, t, None, i, 0, "w", 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"{DOCS}, {EXTRA}").repartition(3)


def _texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_band_distance_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(3000):
        a = [rng.randrange(3) for _ in range(rng.randrange(12))]
        b = [x for x in a if rng.random() < 0.8] if rng.random() < 0.5 else [rng.randrange(3) for _ in range(rng.randrange(12))]
        most, right = rng.randrange(8), _distance(a, b)
        assert band_distance(a, b, most) == (right if right <= most else None)


def test_near_duplicates_group_edited_copies_only(spark):
    rng = random.Random(3)
    rows, group = [], {}
    for g in range(20):
        base = _words(rng, 120).split()
        for copy in range(4):
            text = list(base)
            for _ in range(copy):
                text[rng.randrange(120)] = "changed"
            group[len(rows)] = g * 4
            rows.append((len(rows), " ".join(text)))
    passage = _words(rng, 60)  # shared by texts that are otherwise unlike
    for _ in range(20):
        group[len(rows)] = len(rows)
        rows.append((len(rows), f"{_words(rng, 60)} {passage}"))
    got = {r.doc_id: r.group_id for r in neardup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == group


def _edited(rng: random.Random, text: list[str], share: float) -> list[str]:
    text = list(text)
    for i in rng.sample(range(len(text)), int(share * len(text))):
        text[i] = _words(rng, 1) + "x"
    return text


def _share_found(spark, pairs, others=()):
    """Share of pairs of texts that land in one group, with ``others`` before them."""
    rows = [*others, *(" ".join(text) for pair in pairs for text in pair)]
    got = {r.doc_id: r.group_id for r in neardup.near_duplicates(spark.createDataFrame(enumerate(rows), DOCS)).collect()}
    return sum(got[i] == got[i + 1] for i in range(len(others), len(rows), 2)) / len(pairs)


def test_near_duplicates_up_to_the_promised_edits(spark):
    rng = random.Random(8)
    for share in (0.1, 0.15, 0.2):
        texts = [_words(rng, rng.choice([10, 20, 30, 45, 200])).split() for _ in range(300)]
        assert _share_found(spark, [(t, _edited(rng, t, share)) for t in texts]) > 0.95
    short = [_words(rng, rng.randint(5, 10)).split() for _ in range(200)]
    assert _share_found(spark, [(t, [*t[:2], "changed", *t[3:]]) for t in short]) > 0.95


def test_near_duplicates_behind_a_shared_passage(spark):
    rng = random.Random(9)
    passage = _words(rng, 150)
    others = [f"{passage} {_words(rng, 50)}" for _ in range(60)]
    for share in (0.05, 0.1, 0.2):
        texts = [f"{passage} {_words(rng, 50)}".split() for _ in range(100)]
        assert _share_found(spark, [(t, _edited(rng, t, share)) for t in texts], others) > 0.95


def test_near_duplicates_of_odd_rows(odd_docs):
    got = {r.doc_id: r.group_id for r in neardup.near_duplicates(odd_docs).collect()}
    assert got == {i: {1: 0, 4: 3}.get(i, i) for i in range(12)}
    assert neardup.near_duplicates(odd_docs.limit(0)).count() == 0


def test_huffman_round_trip_and_cost():
    rng = np.random.default_rng(4)
    counts = np.zeros(3000, np.int64)
    counts[rng.choice(3000, 500, replace=False)] = rng.integers(1, 10_000, 500)
    lengths = huffman.code_lengths(counts)
    share = counts[counts > 0] / counts.sum()
    assert np.sum(2.0 ** -lengths[lengths > 0].astype(float)) == 1
    assert 0 <= (share * lengths[counts > 0]).sum() + (share * np.log2(share)).sum() < 1
    ids, bounds = rng.choice(np.flatnonzero(counts), 5000), np.array([0, 0, 3, 700, 700, 5000])
    words, starts, marks = huffman.encode(ids, bounds, lengths, huffman.codes(lengths))
    back = huffman.decode(words, starts[:-1], np.diff(bounds), marks, huffman.decoding_table(lengths))
    assert (back == ids).all()


@needs_tokenizer
def test_token_store_equals_plain_tokenization(spark, odd_docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    folder = spark.conf.get("sheetlake.lake.dir") + "/token-test"
    tokenstore.write_tokens(odd_docs, folder, TOKENIZER)
    start = 0
    for row, (key, text) in zip(tokenstore.read_tokens(spark, folder).orderBy("key").collect(),
                                sorted(_texts(odd_docs).items()), strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert tuple(row) == (key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@needs_tokenizer
def test_counting_tokens_takes_bounded_memory():
    from tokenizers import Tokenizer
    rng = random.Random(12)
    texts = [" ".join("%08x" % rng.getrandbits(32) for _ in range(2000)).translate(str.maketrans("0123456789", "ghijklmnop"))
             for _ in range(150)] + ["", "One\nword, another. ", None]
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    tracemalloc.start()
    try:
        counts = [n for block in text_blocks(pa.array(texts)) for n in encoder.count(block).tolist()]
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    whole = Tokenizer.from_file(TOKENIZER).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert counts == [len(e.ids) for e in whole]
    assert most < 60 << 20  # 300,000 distinct words


def test_packing_holds_every_token_once(spark):
    rng = random.Random(5)
    sizes = {i: rng.choice([1, 5, 40, 64, 65, 200]) for i in range(500)}
    docs = spark.createDataFrame([(i, n, 1) for i, n in sizes.items()], "doc_id long, n int, capacity int")
    rows = packing.pack(docs, F.col("n"), capacities=(16, 64), shard_texts=100).collect()
    told, bins = Counter(), {}
    for r in rows:
        told[r.doc_id] += r.piece_tokens
        bins.setdefault((r.sequence_id, r.capacity), []).append((r.offset, r.piece_tokens))
    assert told == sizes and len({b for b, _ in bins}) == len(bins)
    for (_, capacity), pieces in bins.items():
        ends = [sum(p) for p in sorted(pieces)]
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]  # side by side, without gaps
        assert ends[-1] <= capacity and (capacity == 16 or ends[-1] > 16)
    assert packing.pack(docs.limit(0), F.col("n")).count() == 0


def test_packing_opens_the_length_that_texts_can_fill():
    costs = {c: packing.sequence_cost(c) for c in packing.CAPACITIES}
    bins, _, capacities = packing.best_fit(np.full(300, 300), packing.CAPACITIES, costs)
    assert set(capacities.tolist()) == {1024} and set(np.bincount(bins).tolist()) == {3}


def test_fingerprints_of_edits(odd_docs):
    texts = sorted(_texts(odd_docs).items(), reverse=True)
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(odd_docs).collect()}
    assert len(got) == len(texts)
    for (key, text), (_, after) in zip(texts, [*texts[1:], texts[0]]):
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        row = got[key]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == fingerprints.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
        assert 0 <= row.near_next <= 1 and (row.near_edited == 1 or text != edited)
    assert 0.3 < got[7].near_edited < 0.7
    import pyarrow as pa
    old, new = fingerprints.fingerprints(pa.array(["one line\nsecond line\nthird", "one line\nsecond, edited\nthird"]))
    assert len(fingerprints.edited_paragraphs(old, new)) == 1 and not fingerprints.edited_paragraphs(old, old)


def test_url_rules_equal_brute_force(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow"), ("b", "", "block")]
    urls = [None, "", "no scheme", "http://", "http://A.com/en/x?y", "x://www.a.com/en/#f", "x://za.com/en/",
            "x://a.com", "x://c.b", "x://c.b/q?://d.com/", "x://a.com/EN/", "x://a.com/en/x"]
    pages = spark.createDataFrame([(i, u, "v") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in urlfilter.judge_urls(
        pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    none = ("", "", None, "allow")
    assert got == {
        0: none, 1: none, 2: none, 3: none, 4: ("a.com", "/en/x", "a.com/en/", "block"),
        5: ("www.a.com", "/en/", "www.a.com/en/", "allow"), 6: ("za.com", "/en/", "com/", "allow"),
        7: ("a.com", "", None, "allow"), 8: ("c.b", "", "b", "block"), 9: ("c.b", "/q", "b", "block"),
        10: ("a.com", "/EN/", "com/", "allow"), 11: ("a.com", "/en/x", "a.com/en/", "block")}


def test_models_on_held_out_documents(spark):
    root = data_dir("sf0.1")
    known = spark.read.parquet(f"{root}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    found = language.document_languages(spark, root).where("held_out").join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = toxicity.document_toxicity(spark, root).where("held_out").join(labels, "doc_id").toPandas()
    assert scored.predicted[scored.toxic == 0].mean() < 0.005
    assert scored.predicted[scored.toxic == 1].mean() > 0.8


def test_models_on_odd_rows(spark, odd_docs):
    # Made-up labels and texts for the test.
    learn = spark.createDataFrame([(i, "den haus und" if i % 2 else "the house and you clown", "de" if i % 2 else "en",
                                    1 - i % 2) for i in range(80)], "doc_id long, text string, lang string, toxic int")
    model = language.train_language_model(learn)
    got = {r.doc_id: r.p for r in odd_docs.select(
        "doc_id", language.predict_language(model, F.col("text")).alias("p")).collect()}
    assert [got[i].lang_pred == "und" for i in range(12)] == [i in (0, 1, 2, 5) for i in range(12)]
    assert all(0 <= p.score <= 1 for p in got.values())
    model = toxicity.train_toxicity_model(learn, learn.select("doc_id", "toxic"))
    assert odd_docs.where(toxicity.toxicity_score(model, F.col("text")).between(0, 1)).count() == 12


def test_backoff_scores_equal_brute_force(spark):
    rng = random.Random(6)
    texts = {i: " ".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(30))) for i in range(60)}
    docs = spark.createDataFrame([*texts.items(), (60, None)], DOCS)
    words = {k: t.split() for k, t in texts.items()} | {60: []}
    pairs = Counter(p for w in words.values() for p in zip(["^", *w], w))
    single = Counter(x for w in words.values() for x in w)
    total = sum(single.values())
    context = single + Counter({"^": len(words)})
    for frequent in (1000, 3):  # with all words known to every task, and with few
        rows = lmscore.score_texts(docs, frequent_words=frequent).collect()
        assert len(rows) == 61
        for r in rows:
            right = sum(math.log(pairs[p] / context[p[0]] if pairs[p] > 1 else 0.4 * single[p[1]] / total)
                        for p in zip(["^", *words[r.doc_id]], words[r.doc_id]))
            assert r.n_words == len(words[r.doc_id]) and math.isclose(r.log_score, right, abs_tol=1e-9)
    assert lmscore.score_texts(docs.limit(0)).count() == 0


def test_templates_find_changed_questions(spark, odd_docs):
    question = "Tom has {} apples and gives {} apples to his friend {}, then Tom eats {} more kg of apples at home"
    items = spark.createDataFrame([(1, question.format(12, 5, "Anna", 12)), (2, None), (3, "too short"),
                                   (4, "six words make a short item")], "item_id int, text string")
    docs = spark.createDataFrame([
        (1, "So it goes. " + question.format(30, 7, "Eve", 30)), (2, question.format("3.5", 7, "Anna", "3.5")),
        (3, question.format(30, 7, "Eve", 31)), (4, "Six words, make a SHORT item!"), (5, None)], DOCS)
    got = {(r.doc_id, r.item_id) for r in decontaminate.contamination(docs, items).collect()}
    assert got == {(1, 1), (2, 1), (4, 4)}
    assert decontaminate.contamination(odd_docs, items).count() == 0
    assert decontaminate.contamination(docs, items.limit(0)).count() == 0


def test_templates_find_parts_of_questions(spark):
    words = ("a farmer puts 12 eggs into every box and sells each full box at the market "
             "for 3 coins while another 12 eggs stay at home for breakfast").split()
    items = spark.createDataFrame([(1, " ".join(words))], "item_id int, text string")
    docs = spark.createDataFrame([(1, " ".join(words[:15]) + " and then 7 or 8 or 9 people came by with 40 or 50 more"),
                                  (2, " ".join([*words[:16], "hall", *words[16:]]))], DOCS)
    assert {r.doc_id for r in decontaminate.contamination(docs, items).collect()} == {1, 2}


def test_templates_find_changed_names_that_begin_sentences(spark):
    question = "{0} has 12 red apples. {1} has 5 green apples. {0} gives 3 apples to {1}. {1} eats 2 of them."
    items = spark.createDataFrame([(1, question.format("Tom", "Anna"))], "item_id int, text string")
    docs = spark.createDataFrame([(1, question.format("Omar", "Lucy"))], DOCS)
    assert decontaminate.contamination(docs, items).count() == 1


def test_templates_find_questions_in_any_case_and_with_longer_names(spark):
    rng = random.Random(5)
    names = ["Tom", "Anna", "Omar", "Lucy", "Ivan", "Mary Jane", "Tom Smith"]

    def question(n: int, a: str, b: str) -> str:
        words = _words(random.Random(n), 14).split()
        return " ".join([a, "has", str(n), *words[:6], "for", b, "and", *words[6:], "so", a, "keeps", str(n), "of them"])

    made = [(i, question(i, *rng.sample(names[:5], 2))) for i in range(30)]
    items = spark.createDataFrame([*made, (99, "Only four words here")], "item_id int, text string")
    forms = {0: str, 1: str.lower, 2: str.upper}
    docs = [(i + 100 * k, f"He said that {form(text)} and left.") for k, form in forms.items() for i, text in made]
    docs += [(i + 300, "So: " + question(i, *rng.sample(names, 2))) for i, _ in made]
    docs += [(999, "only FOUR words here!"), (998, "there are only four words here in this text"), (997, _words(rng, 300))]
    found = {(r.doc_id, r.item_id) for r in decontaminate.contamination(spark.createDataFrame(docs, DOCS), items).collect()}
    assert found == {(i + 100 * k, i) for k in range(4) for i in range(30)} | {(999, 99)}


def test_archives_of_both_versions(spark):
    def archive(version, records):
        about = f"{version} 0 Test\nfields\n".encode()
        parts = [b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain %d\n%s" % (len(about), about)]
        for uri, payload in records:
            content = b"HTTP/1.0 200 OK\r\nX-Key: %s\r\n\r\n" % uri[-1:].encode() + payload
            middle = "200 - - 0 t.arc " if version == 2 else ""
            parts.append(f"{uri} 1.2.3.4 20010203040506 text/html {middle}{len(content)}\n".encode() + content)
        return b"\n".join(parts)

    same = "Grüße\r\n\r\nWARC/1.1\r\n".encode()
    archives = spark.createDataFrame([("a.arc", archive(1, [("http://x/a b3", same), ("http://x/1", b"")])),
                                      ("b.arc", archive(2, [("http://x/2", same), ("http://x/4", b"")]))],
                                     "path string, content binary")
    folder = spark.conf.get("sheetlake.lake.dir") + "/archive-test"
    webarchive.convert_archives(archives, folder, "X-Key")
    rows = {r.key: r for r in webarchive.read_archives(spark, folder).collect()}
    assert {k: (r.record_type, r.payload_bytes) for k, r in rows.items()} == {
        "1": ("response", 0), "2": ("response", len(same)), "3": ("revisit", len(same)), "4": ("revisit", 0)}
    assert rows["3"].refers_to == rows["2"].record_id and rows["4"].refers_to == rows["1"].record_id
    assert rows["3"].payload_digest == rows["2"].payload_digest == webarchive.payload_digest(same)
    assert rows["3"].uri == "http://x/a b3" and rows["1"].date == "2001-02-03T04:05:06Z"
    with pytest.raises(ValueError):
        list(webarchive.arc_records(archive(1, [("http://x/1", b"cut")])[:-1]))
