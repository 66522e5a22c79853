"""Each text operator against a brute-force version on small made-up rows, with
nulls, empty and long texts, repeated rows, ties and clashing column names."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlake.llm import (
    decontaminate,
    html_text,
    line_quality,
    mixing,
    passage_dedup,
    sharding,
    simhash,
    suffix_sort,
    token_rollup,
    toxicity,
    window_dedup,
)

SCHEMA = "doc_id long, text string, lang string, source string, shard string, starts string, _key string"


def _texts():
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 8))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(words, n)) + "."

    shared = prose(60)
    texts = [prose(int(n)) for n in rng.integers(5, 300, 40)]
    texts += [texts[3]] * 5 + [texts[4].replace(" ", "  ", 3)] + [prose(30) + "\n" + shared + " " + prose(9) for _ in range(12)]
    texts += [None, "", " \t\n", "é" * 300, "one", "For " * 900, prose(9000), shared, shared + " " + shared]
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", None if k % 9 == 0 else f"s{k % 3}", "x", "y", "z") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[7], (None, TEXTS[5], None, None, None, None, None)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_suffix_sort_finds_exactly_the_repeated_strings():
    text = np.random.default_rng(0).integers(0, 2, 2000).astype(np.uint8)
    text[900:1300] = text[50:450]
    text[1500:1700] = 65
    for length in (16, 17, 23, 40, 200):
        starts = np.arange(len(text) - length + 1)
        seen = Counter(text[s : s + length].tobytes() for s in starts)
        expected = [seen[text[s : s + length].tobytes()] > 1 for s in starts]
        assert suffix_sort.repeated_starts(text, starts, length).tolist() == expected


@pytest.mark.parametrize("length", [40, 200])
def test_repeated_passages(spark, docs, empty, length):
    rows = [(i, t.encode()) for i, t in _rows(docs)]
    seen = Counter(b[k : k + length] for _, b in rows for k in range(len(b) - length + 1))
    expected = []
    for i, b in rows:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected.append((i, len(b), int(gone.sum()), spans, bytes(x for x, g in zip(b, gone) if not g)))
    got = passage_dedup.remove_repeated_passages(spark, docs, length, cell_bits=16)
    order = lambda r: (r[0] is None, r[0] or 0)
    found = [(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got.collect()]
    assert sorted(found, key=order) == sorted(expected, key=order)
    assert passage_dedup.remove_repeated_passages(spark, empty, length, cell_bits=16).count() == 0


@pytest.mark.parametrize("width", [4, 13])
def test_repeated_windows(spark, docs, empty, width):
    last = 1 << 63
    rows = [(last if i is None else i, t.encode().split()) for i, t in _rows(docs)]
    first: dict = {}
    for i, w in rows:
        for k in range(len(w) - width + 1):
            key = tuple(w[k : k + width])
            first[key] = min(first.get(key, i), i)
    expected = []
    for i, w in rows:
        gone = [False] * len(w)
        for k in range(len(w) - width + 1):
            if first[tuple(w[k : k + width])] < i:
                gone[k : k + width] = [True] * width
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        expected.append((i, len(w), sum(gone), hashlib.sha256(kept).hexdigest(), kept.decode()))
    got = window_dedup.remove_repeated_windows(spark, docs, width, cell_bits=16)
    assert sorted((last if r["doc_id"] is None else r["doc_id"], r["n_words"], r["n_removed"], r["kept_sha256"],
                   r["kept_text"]) for r in got.collect()) == sorted(expected)
    assert window_dedup.remove_repeated_windows(spark, empty, width, cell_bits=16).count() == 0


def _fingerprint(text):
    w = text.encode().lower().split()
    h = [xxhash.xxh64_intdigest(b" ".join(w[k : k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_near_duplicate_groups(spark, docs, empty, distance):
    rows = [(1 << 63 if i is None else i, _fingerprint(t)) for i, t in _rows(docs)]
    group = {p: {p} for _, p in rows}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= distance and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[a]:
                    group[p] = group[a]
    expected = [(i, f"{p:016x}", min(j for j, q in rows if q in group[p])) for i, p in rows]
    got = simhash.near_duplicate_groups(spark, docs, distance=distance)
    assert sorted((1 << 63 if r[0] is None else r[0], r[1], r[2]) for r in got.collect()) == sorted(expected)
    assert simhash.near_duplicate_groups(spark, empty).count() == 0


def test_thresholds_cost_least():
    assert simhash.allocate([[0, 5, 9], [0, 1, 2], [0, 7, 8]], 0) == (7.0, [0, 1, -1])


def test_contamination(spark, docs, empty):
    items = [(1, TEXTS[3]), (2, TEXTS[10][:60].rpartition(" ")[0]), (3, None), (4, ""), (5, "never seen anywhere"), (5, "ONE"),
             (1, TEXTS[3])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
    expected = []
    for i, t in _rows(docs):
        w, hit, ids = split(t), set(), set()
        for item, text in items:
            own = split(text)
            for k in range(max(1, len(own) - 12)) if own else ():
                part = own[k : k + 13]
                for s in range(len(w) - len(part) + 1):
                    if w[s : s + len(part)] == part:
                        hit.update(range(s, s + len(part)))
                        ids.add(str(item))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        expected.append((-1 if i is None else i, len(w), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(w)))
    got = decontaminate.contamination_report(spark, docs, bench)
    assert sorted((-1 if r[0] is None else r[0], *r[1:6]) for r in got.collect()) == sorted(expected)
    assert decontaminate.contamination_report(spark, empty, bench).count() == 0
    assert decontaminate.contamination_report(spark, docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_shards_are_even_and_slots_gapless(spark, docs, empty):
    got = sharding.shard_by_bytes(docs, shards=7).collect()
    assert len(got) == docs.count()
    target, largest = sum(r["size"] for r in got) / 7, max(r["size"] for r in got)
    for shard in range(7):
        own = [r for r in got if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - target) <= largest
    assert sharding.shard_by_bytes(empty).count() == 0


def test_mix_meets_its_targets(spark, docs, empty):
    tokens = {i: len(t.split()) for i, t in _rows(docs)}
    every = mixing.mix_sources(docs, max_repeats=2.0).collect()
    count = Counter(r["doc_id"] for r in every)
    assert set(count) == set(tokens) and max(count[i] for i in count if i != 7) <= 2
    natural = mixing.source_passes(docs, entropy=0.0).collect()
    assert all(abs(r["passes"] - 1) < 1e-6 for r in natural)
    even = mixing.source_passes(docs, entropy=0.9999).collect()
    assert max(r["weight"] for r in even) - min(r["weight"] for r in even) < 0.05
    assert mixing.mix_sources(empty, entropy=0.9).count() == 0


def test_line_rules(spark, docs, empty):
    junk = "home | shop | cart | help\nA plain sentence stands here for the reader to enjoy.\nAll rights reserved."
    extra = spark.createDataFrame([(900, junk), (901, " | ".join(["menu"] + [f"w{k}" for k in range(40)]))], "doc_id long, text string")
    got = {r["doc_id"]: r for r in line_quality.clean_lines(docs.select("doc_id", "text").union(extra)).collect()}
    assert got[900]["clean_text"] == "A plain sentence stands here for the reader to enjoy." and got[900]["n_bad_lines"] == 2
    assert not got[901]["kept"] and not got[901]["base_failed"]
    for i, t in _rows(docs):
        w = t.split()
        seen = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = {j for k in range(len(w) - 7) if seen[tuple(w[k : k + 8])] > 1 for j in range(k, k + 8)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(again))
        assert got[i]["base_failed"] == (len(w) < 20 or 100 * len(again) > 30 * len(w))
    assert line_quality.clean_lines(empty).count() == 0


def test_token_totals_follow_changes(spark, tmp_path):
    rows = spark.createDataFrame([("a", "en", None, "some words"), ("a", "en", None, "more"), ("b", None, None, "x y z")],
                                 "source string, lang string, old_text string, new_text string")
    ranks, table = token_rollup.default_tokenizer(), str(tmp_path)
    assert token_rollup.totals(spark, table).count() == 0
    assert token_rollup.commit_batch(spark, table, "1", rows, ranks)
    before = sorted(map(tuple, token_rollup.totals(spark, table).collect()))
    assert not token_rollup.commit_batch(spark, table, "1", rows, ranks)
    assert sorted(map(tuple, token_rollup.totals(spark, table).collect())) == before
    assert {r[0]: r[3] for r in before} == {"a": 2, "b": 1}
    undo = rows.select("source", "lang", F.col("new_text").alias("old_text"), F.lit(None).cast("string").alias("new_text"))
    token_rollup.commit_batch(spark, table, "2", undo, ranks)
    assert token_rollup.totals(spark, table).count() == 0


def test_main_text_leaves_out_everything_else(spark):
    """The page is made up for the test."""
    page = ('<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href="/">Home</a></nav>'
            '<div class="cookie-notice">We use cookies.</div><article><h1>Short</h1><p>First <b>bold</b>ly &amp; well.<p>Second,'
            '\n here.<script>var a="</p>";</script><form>Mail <input></form><section id="comments"><p>Great post, thanks!</p>'
            '</section></article><aside>More</aside><footer>&copy; Us</footer></body></html>')
    plain = "<body><ul><li><a href=x>Menu one</a><li><a href=y>Menu two</a></ul><div><p>" + "A long sentence, with words. " * 9 + "</p></div>"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", plain)], "page_id long, url string, html string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract_main_text(pages).collect()}
    assert got[1][0] == "Short First boldly & well. Second, here."
    assert got[2] == got[3] == ("", 0)
    assert got[4][0] == ("A long sentence, with words. " * 9).strip()


PROSE = "A long sentence, with words, stands here for the reader. " * 6


def test_ratios_decide_inside_and_outside_of_marked_articles():
    """The pages are made up for the test."""
    article = f"<article><header><h1>Title</h1></header><p>{PROSE}</p><ul><li>Eggs</li></ul><p>Short end.</p>"
    assert html_text.main_text(article + "<div class=hint>Sign up now</div></article>") == f"Title {PROSE}Eggs Short end."
    cards = "".join(f"<article><h3><a href={k}>Card {k}</a></h3><p>Teaser {k}</p></article>" for k in range(4))
    assert html_text.main_text(f"<body><div><h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p></div>{cards}</body>") == f"Title {PROSE}{PROSE}".strip()


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class=elementor-widget-container", "form id=page"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrappers_with_telling_names_keep_their_article(wrapper, inner):
    """The page is made up for the test."""
    page = (f"<body><{wrapper}><nav>Home, shop and more.</nav><{inner}><h1>Title</h1><p>{PROSE}</p></{inner}>"
            f"<div class=comments><p>Great post, thanks!</p></div></{wrapper.split()[0]}><footer>Us.</footer></body>")
    assert html_text.main_text(page) == f"Title {PROSE}".strip()


def test_toxicity_on_held_out_documents(spark, sf01, empty):
    docs, labels = (spark.read.parquet(os.path.join(os.path.dirname(sf01), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    got = toxicity.score_documents(spark, docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in got]) > 0.95
    assert toxicity.score_documents(spark, empty, labels).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, sf01):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf01)
        assert kept.columns == docs.columns, name
        kept = kept.checkpoint()
        assert kept.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, kept, sf01).count() == kept.count()


def test_stages_drop_rows_and_not_whole_ids(spark, sf01):
    """Rows without a doc_id, or with a repeated one, stand for themselves."""
    x, y, z = TEXTS[10], TEXTS[11], TEXTS[12]
    rows = [(5, x), (8, x), (5, y), (3, y), (None, z), (None, z), (None, TEXTS[13]), (7, TEXTS[14]), (7, TEXTS[14])]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string").repartition(3)
    order = lambda found: sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)
    expected = [(5, x), (3, y), (None, z), (None, TEXTS[13]), (7, TEXTS[14])]
    assert order(corpus_pipeline.drop_near_duplicates(spark, docs, sf01)) == sorted(expected, key=str)

    bench = spark.createDataFrame([(1, z), (2, y)], "item_id long, text string")
    assert order(decontaminate.keep_uncontaminated(spark, docs, bench)) == sorted(
        [r for r in rows if r[1] not in (y, z)], key=str)

    known, labels = (spark.read.parquet(os.path.join(sf01, f"{t}.parquet")) for t in ("documents", "labels"))
    mixed = known.select("doc_id", "text").union(known.select(F.lit(None).cast("long"), "text"))
    toxic = toxicity.score_documents(spark, mixed, labels).groupBy("doc_id").agg(F.sum(1 - F.col("predicted")).alias("n"))
    clean = toxic.where("doc_id is null").first()["n"]
    assert clean > 0 and toxicity.keep_clean(spark, mixed, labels).where("doc_id is null").count() == clean


def test_items_of_few_words_can_be_near(spark):
    docs = spark.createDataFrame([(1, "blue then a green kite"), (2, "blue sky"), (3, "kite")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "green blue"), (2, "kite")], "item_id long, text string")
    got = decontaminate.contamination_report(spark, docs, bench).collect()
    assert {r["doc_id"]: r["n_near_items"] for r in got} == {1: 2, 2: 0, 3: 1}


def test_training_sample_sorts_only_what_it_keeps(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE", {0: 3, 1: 2})
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("words").alias("text"))
    sample = toxicity._sample(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    assert Counter(r["toxic"] for r in sample.collect()) == {0: 3, 1: 2}
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "Window" not in plan
