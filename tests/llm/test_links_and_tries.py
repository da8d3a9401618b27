"""N-gram joins, hard negatives and prefix tries against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from sheetlake.llm import jaccard
from sheetlake.llm.conversations import prefix_trie
from sheetlake.llm.jaccard import jaccard_groups
from sheetlake.llm.negatives import PackedVectors, hard_negatives


def _ngram_set(text, size=5):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def _components(sets, percent=80):
    least = list(range(len(sets)))

    def find(i):
        while least[i] != i:
            i = least[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                one, other = find(i), find(j)
                least[max(one, other)] = min(one, other)
    return [find(i) for i in range(len(sets))]


@pytest.fixture(scope="module")
def copied_texts():
    """Chains of copies that drift apart, a passage that many share, and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", " \t\n", "Ein Wort", "ein\x0bwort", "a b c d e", "A B C D E F", "été à", "ÉTÉ à"]
    for _ in range(6):
        words = [word() for _ in range(rng.choice([12, 60, 200]))]
        for _ in range(12):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = word()
    texts += [passage + " " + " ".join(word() for _ in range(rng.choice([5, 15, 60]))) for _ in range(30)]
    return texts + texts[10:14]


def test_ngram_groups_equal_all_pairs(spark, copied_texts):
    rows = [(i, t, i, "x", None) for i, t in enumerate(copied_texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, x long, key string, row int").repartition(3)
    sets = [_ngram_set(t) for t in copied_texts]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(docs).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, _components(sets)))}
    assert len(set(_components(sets))) < len(sets) - 20


def test_ngram_groups_of_rows_without_or_with_one_key(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (7, "something else"), (3, "SOMETHING else"), (None, "alone")],
                                 "doc_id long, text string")
    got = sorted(map(tuple, jaccard_groups(docs).collect()), key=str)
    assert got == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (7, 1, 3), (3, 1, 3), (None, 1, None)], key=str)
    assert jaccard_groups(docs.limit(0)).collect() == []


def test_signatures_tell_texts_that_share_few_ngrams(spark):
    rng = random.Random(5)
    common = [rng.getrandbits(63) - (1 << 62) for _ in range(20)]
    sets = [{*common[:n], *(rng.getrandbits(63) - (1 << 62) for _ in range(20 - n))} for n in (20, 18, 10, 2)]
    keys = spark.createDataFrame([(x, key) for x, found in enumerate(sets) for key in found], "x long, key long")
    signed = keys.groupBy("x").agg(*jaccard._signature())
    others = signed.toDF("y", "most", *(f"others{i}" for i in jaccard._SIGNATURE))
    for x, y, most in signed.crossJoin(others).selectExpr("x", "y", jaccard._most_shared()).collect():
        assert len(sets[x] & sets[y]) <= most <= len(sets[x] & sets[y]) + 4


@pytest.mark.parametrize("largest", [3, 500, 1 << 20, 1 << 40])
def test_packed_scores_are_exact(largest):
    rng = random.Random(largest)
    draw = lambda n: np.array([[rng.randint(-largest, largest) for _ in range(64)] for _ in range(n)], object)
    vectors, others = draw(7), draw(3)
    kind = np.int64 if largest < 1 << 30 else object
    packed = PackedVectors(vectors.astype(kind), others.astype(kind))
    assert packed.scores(others.astype(kind)).tolist() == (others @ vectors.T).tolist()
    assert packed.fields > 1 or largest > 500


def _negatives(rows, every):
    kept = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept[i] = min(kept.get(i, (label, vector)), (label, vector))
    ints = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in kept.items()}
    out = set()
    for i, (label, v) in ints.items():
        if i % every == 0:
            ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, (other, w) in ints.items() if j != i)
            for p, j in [(-s, j) for s, j, other in ranked if other == label][:5]:
                near = [(k, -s) for s, k, other in ranked if other != label and 80 * p <= 100 * -s <= 100 * p][:5]
                out |= {(i, j, rank, k, p, s) for rank, (k, s) in enumerate(near, 1)}
    return out


def test_hard_negatives_equal_all_scores(spark):
    rng = random.Random(6)
    # Few different values, so that many scores are equal.
    rows = [(i, [rng.choice([-0.5, 0.25, 0.5]) for _ in range(8)], rng.randrange(3)) for i in range(300)]
    rows += [(300, None, 1), (310, [0.5] * 8, None), (320, [math.nan] * 8, 1), (330, [None] * 8, 1), (340, [math.inf] * 8, 1),
             (350, [], 1), (360, [0.5] * 3, 1), (10, [0.5] * 8, 0), (10, [0.5] * 8, 0), (None, [0.5] * 8, 1)]
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, label int, rank int, id string")
    assert {tuple(r) for r in hard_negatives(vectors, every=10).collect()} == _negatives(rows, 10)
    assert hard_negatives(vectors.limit(0)).collect() == []


def _trie(turns, forks):
    """The trie by putting every fork's text together."""
    own = defaultdict(list)
    for conv, turn, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "")):
        own[conv].append((role or "", text or ""))
    built = {c: tuple(own.get(base, [])[:head] + own.get(c, [])[head:]) for c, base, head in forks}
    members = defaultdict(list)
    for conv, found in built.items():
        for depth in range(len(found) + 1):
            members[found[:depth]].append(conv)
    below = lambda node: [n for n in members if n[:len(node)] == node]
    children = lambda node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
    return {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children(node)),
             sum(not children(n) for n in below(node)),
             sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n),
             hashlib.sha256(",".join(str(c) for c in sorted(convs) if built[c] == node).encode()).hexdigest())
            for node, convs in members.items()}


@pytest.fixture(scope="module")
def chats():
    """Chat turns made up for the test: few different ones, one long chat, odd rows."""
    rng = random.Random(7)
    turns = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["hi", "où ?", ""])) for c in range(40) for t in range(rng.randrange(1, 6))]
    turns += [(40, t, "user", f"again {t % 7}") for t in range(300)] + [(41, t, "user", f"again {t % 7}") for t in range(299)]
    turns += [(42, None, None, None), (42, 1, "user", None), (43, 5, "user", "x"), (43, 5, "user", "x"), (None, 0, "user", "lost")]
    forks = [(c, c - c % 5, c % 4) for c in range(44)] + [(50, 999, 2), (51, 40, 290)]
    return turns, forks


# With a small prime, unequal prefixes get equal fingerprints and other hashes must be tried.
@pytest.mark.parametrize("prime", [(1 << 61) - 1, 307])
def test_prefix_trie_equals_one_of_whole_texts(spark, chats, prime):
    turns, forks = chats
    given = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, depth int").repartition(4)
    plan = spark.createDataFrame(forks, "conv_id long, base_id long, head long")
    assert {tuple(r) for r in prefix_trie(given, plan, prime=prime).collect()} == _trie(turns, forks)


def test_prefix_trie_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns, spark.createDataFrame([], "conv_id long, base_id long, head long")).collect() == []
