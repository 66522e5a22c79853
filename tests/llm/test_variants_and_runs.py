"""Near copies by word pairs, spelling variants and periodic runs, each against a
brute-force version on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from reviewlake.llm import lsh_forest, periodic_runs, spelling

SCHEMA = "doc_id long, text string, node string, region string, runs string, n long"


def _table(spark, texts, parts=4):
    return spark.createDataFrame([(i, t, "a", "b", "c", 1) for i, t in texts], SCHEMA).repartition(parts)


def _edited(rng, words, share):
    return " ".join(w if rng.random() > share else f"x{rng.integers(1000)}" for w in words)


def _copies(shares):
    """A large group of copies with these shares of words changed, small groups,
    and texts of odd shape."""
    rng = np.random.default_rng(5)
    vocabulary = [f"w{k}" for k in range(3000)]
    base = list(rng.choice(vocabulary, 60))
    texts = [_edited(rng, base, rng.choice(shares)) for _ in range(120)]
    for _ in range(30):
        words = list(rng.choice(vocabulary, int(rng.integers(3, 90))))
        texts += [" ".join(words), _edited(rng, words, 0.04), " ".join(words).upper()]
    texts += [None, "", " \n", "one", "ONE", "one one", "one one one", "two words", " ".join(rng.choice(vocabulary, 30000))]
    rows = [(int(i), t) for i, t in zip(rng.permutation(len(texts)) + 10, texts)]
    return rows + [rows[3], (None, texts[4]), (None, "alone here in this text")]


@pytest.mark.parametrize("limit, shares", [(4096, [0.02, 0.06, 0.1]), (6, [0.01, 0.03]), (6, [0.02, 0.06, 0.1])])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, limit, shares):
    """Also where a group outnumbers what one region may hold."""
    monkeypatch.setattr(lsh_forest, "REGION_DOCUMENTS", limit)
    copies = _copies(shares)
    last = 1 << 63
    rows = [(last if i is None else i, (t or "").lower().split()) for i, t in copies]
    sets = [frozenset(zip(w, w[1:])) or frozenset(w) for _, w in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = group[a], group[b]
            group = [new if g == old else g for g in group]
    low = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in group}
    expected = [(i, len(s), low[g], i == low[g]) for (i, _), s, g in zip(rows, sets, group)]
    got = lsh_forest.near_duplicate_groups(spark, _table(spark, copies))
    found = [(last if r[0] is None else r[0], r[1], last if r[2] is None else r[2], r[3]) for r in got.collect()]
    assert sorted(found) == sorted(expected)


def test_near_copies_of_no_documents(spark):
    assert lsh_forest.near_duplicate_groups(spark, _table(spark, [])).count() == 0


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("leaf", [1, 3, 100])
def test_spelling_variants(spark, monkeypatch, leaf):
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    rng = np.random.default_rng(8)
    words = {"".join(rng.choice(list("abé"), rng.integers(3, 8))) for _ in range(150)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa", "Größe"}
    texts = [(k, " ".join(rng.permutation(np.repeat([w], int(rng.choice([1, 3, 20, 110])))))) for k, w in enumerate(sorted(words))]
    texts += [(7, "AAAAAA-aaaaaa aaaaaa1aaaaaa"), (None, "aaaaaa"), (900, None), (901, ""), (902, "x" * 3000)]
    counts = Counter(w.encode().lower().decode() for _, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in counts.items() if len(w) >= 4 and k >= 3}
    near = {w: [v for v in n if _one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= 5 * n[w]:
            form[w] = best

    def root(w):
        while w in form:
            w = form[w]
        return w

    expected = [(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n]
    got = spelling.spelling_variants(spark, _table(spark, texts), min_letters=4, min_count=3)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert any(root(w) != form[w] for w in form)


def test_spelling_variants_of_no_documents(spark):
    assert spelling.spelling_variants(spark, _table(spark, [])).count() == 0


def _runs(words, repeats=4, least=6):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, repeats * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def test_periodic_runs(spark):
    rng = np.random.default_rng(9)
    texts = []
    for k in range(150):
        words = [f"v{x}" for x in rng.integers(0, 2 + k % 4, int(rng.integers(0, 70)))]
        if len(words) > 12 and k % 2:
            a = int(rng.integers(len(words)))
            p = 1 + (len(words) - a) // int(rng.integers(3, 11))
            words = [words[i if i < a else a + (i - a) % p] for i in range(len(words))]
        texts.append((k, "\t".join(words)))
    texts += [texts[5], (None, texts[7][1]), (900, None), (901, " \n "), (902, "la " * 20000), (903, "é ß " * 9)]
    expected = []
    for i, text in texts:
        words = (text or "").split()
        runs = _runs(words)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        expected.append((i, runs, best, " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["strongest"] and tuple(r["strongest"]), r["collapsed"])
           for r in periodic_runs.collapse_runs(_table(spark, texts)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert periodic_runs.run_report(_table(spark, [])).count() == 0
