"""Corpus jobs against brute-force versions, over small rows that each test makes up.

The texts are invented; they hold NULL, empty and very long ones, copies and near copies.
"""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from kestrel.llm import cotraining, extraction, mixing, near, packing, records, repeats, rules, sketch, urls
from kestrel.llm.suffixes import suffix_array
from kestrel.llm.tokens import Encoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies long"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdeé", k=pick.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [" ".join(words(i, 30 + 7 * i)) for i in range(30)]
    edited = texts[20].split(" ")
    edited[50] = "changed"
    texts += [texts[3], texts[3], " ".join(edited), None, "", " \n\t", "one two", "Same Line " * 4000]
    texts += [" ".join(words(99, 10)) + " " + texts[10][40:400] + "."]
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 3}", len(t or ""), 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def empty(docs):
    return docs.where("doc_id < 0")


def test_suffixes_are_in_order():
    pick = random.Random(1)
    for _ in range(500):
        text = [pick.randint(1, pick.choice([1, 2, 8])) for _ in range(pick.randint(0, 40))] + [0]
        assert suffix_array(np.array(text)) == sorted(range(len(text)), key=lambda i: text[i:])


def check_repeats(docs):
    texts = {k: t.encode() for k, t in texts_of(docs).items()}
    seen: dict[bytes, int] = {}
    for t in texts.values():
        for i in range(len(t) - 199):
            seen[t[i : i + 200]] = seen.get(t[i : i + 200], 0) + 1
    for row in repeats.remove_repeats(docs).collect():
        t = texts[row.doc_id]
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert (row.n_removed, bytes(row.kept)) == (gone.sum(), bytes(b for b, g in zip(t, gone, strict=True) if not g)), row.doc_id


def test_repeats_equal_brute_force(docs):
    check_repeats(docs)
    assert repeats.remove_repeats(empty(docs)).count() == 0


@pytest.mark.parametrize("many", [1, 3, 12])
def test_repeats_around_a_passage_that_all_texts_quote(spark, monkeypatch, many):
    # quotes of 150 to 400 bytes, some of which go on alike for a few letters before or after
    monkeypatch.setattr(repeats, "MANY", many)
    pick = random.Random(5)
    quote = " ".join(words(7, 120))
    texts = []
    for i in range(60):
        start, size = pick.choice([0, 0, 30, 170]), pick.choice([150, 190, 199, 230, 400])
        before, after = ("".join(pick.choices("ab", k=pick.randint(0, 9))) for _ in range(2))
        texts.append(" ".join(words(100 + i, 20)) + before + quote[start : start + size] + after + " ".join(words(200 + i, 20)))
    texts += ["ab" * 300, "ab" * 150 + quote[:300], texts[0]]
    check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))


def test_near_duplicates(docs):
    found = {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()}
    groups = {i: i for i in found} | {30: 3, 31: 3, 32: 20, 34: 33, 35: 33}
    assert found == groups
    assert near.without_near_duplicates(docs.union(docs)).count() == len(set(groups.values()))
    assert near.near_duplicates(empty(docs)).count() == 0


def test_near_duplicates_around_a_common_passage(spark):
    # made-up texts: all hold one passage, and only two and two have half of their own words in common too
    passage = words(1, 300)
    texts = [" ".join(passage + words(1000 + i // 2, 44) + words(2000 + i, 36)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()}
    assert found == {i: i - i % 2 for i in range(400)}


def test_texts_of_too_different_lengths_are_not_aligned(spark, monkeypatch):
    # made-up texts: each starts like the first one and goes on for longer, so they share sketches
    base = words(3, 260)
    docs = spark.createDataFrame([(i, " ".join(base[: 60 + 20 * i])) for i in range(10)], "doc_id long, text string").coalesce(1)
    aligned = spark.sparkContext.accumulator(0)
    real = near.similarity

    def similarity(a, b, threshold):
        assert min(len(a), len(b)) >= threshold * max(len(a), len(b))
        aligned.add(1)
        return real(a, b, threshold)

    monkeypatch.setattr(near, "similarity", similarity)
    assert {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()} == {i: min(i, 2) for i in range(10)}
    assert aligned.value > 0


def test_mix_meets_targets(docs):
    size = mixing.word_count(F.col("text"))
    mixed = mixing.mix(docs, size=size, weights=[5, 2, 1], preference=mixing.longer_first(size))
    rows = mixed.collect()
    assert rows == mixing.mix(docs, size=size, weights=[5, 2, 1], preference=mixing.longer_first(size)).collect()
    taken: dict = {}
    for r in rows:
        assert 0 <= r.copies <= 2
        taken.setdefault((r.source, r.source_size, r.target), []).append(r["size"] * r.copies)
    assert sum(t for _, _, t in taken) == pytest.approx(1.5 * sum(s for _, s, _ in taken))
    for (_, total, target), own in taken.items():
        # whole documents can't come nearer than half the longest one, which is most of its source here
        assert target <= 2 * total and abs(sum(own) - target) <= max(0.05 * total, max(own) / 4)
    assert mixing.repeated(mixed).count() == sum(r.copies for r in rows)
    assert mixing.mix(empty(docs), size=size, weights=[1]).count() == 0


def test_mix_goes_on_after_a_long_document(spark):
    # one document is longer than the next thousands together, wherever it comes in the order
    docs = spark.range(20_001).selectExpr("id AS doc_id", "'s' AS source", "IF(id = 0, 15000, 1) AS n")
    for seed in range(3):
        mixed = mixing.mix(docs, size=F.col("n"), weights=[1], share=0.4, seed=seed)
        assert mixed.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] == int(0.4 * 35_000)


def test_statistics_and_decision_list(spark, docs):
    texts = texts_of(docs)
    for r in rules.statistics(docs).collect():
        own = texts[r.doc_id].encode().split()
        assert r.n_words == len(own) and r.word_chars == sum(len(w.decode()) for w in own)
        runs = [tuple(own[i : i + 8]) for i in range(len(own) - 7)]
        repeated = {i + k for i, w in enumerate(runs) if runs.count(w) > 1 for k in range(8)} if len(runs) < 1000 else set(range(len(own)))
        assert r.n_repeat_words == len(repeated)
    rng = np.random.default_rng(0)
    x = {"symbols_per_word": np.r_[np.zeros(300), rng.uniform(0.5, 2, 100)], "marks_per_word": rng.random(400)}
    learned = rules.learn_rules(x, np.arange(400) >= 300)
    assert len(learned) == 1 and 0.1 < learned[0][0].threshold < 0.6
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert rules.judge(docs, labels).where("kept = base_failed").count() == 0
    assert rules.judge(empty(docs), labels).count() == 0


def test_sketches_estimate_and_merge(docs):
    rows = docs.select("source", sketch.sketch(F.col("text")).alias("sketch"), "text")
    same = rows.select(sketch.resemblance(F.col("sketch"), F.col("sketch")).alias("r"), sketch.containment(F.col("sketch"), F.col("sketch")).alias("c")).distinct().collect()
    assert [(r.r, r.c) for r in same] == [(1.0, 1.0)]
    merged = {r.source: r.sketch for r in sketch.merged(rows, ["source"]).collect()}
    every: dict = {}
    for r in rows.collect():
        every.setdefault(r.source, set()).update(r.sketch)
    assert merged == {s: sorted(v)[: sketch.K] for s, v in every.items()}


def test_url_rules(spark):
    listed = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "a.org", "/x")]
    cases = {
        "http://Example.NET/en/1?q#f": ("example.net/en/", "allow"), "http://example.net/de/": ("net/", "block"), "http://net?x": (None, "allow"),
        "https://b.a.org/xy": ("a.org/x", "block"), "https://ba.org/xy": (None, "allow"), "no url": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in cases], "url string, rule string")
    assert {r.url: (r.rule, r.verdict) for r in urls.judge_urls(pages, listed).collect()} == cases
    assert urls.judge_urls(pages.limit(0), listed).count() == 0


def test_cached_ids_equal_whole_text_encoding():
    encoder, pick = Encoder(tokenizer_file()), random.Random(2)
    parts = [*"ab'sé1 .,  \n\n\t\r\x1c\x85\xa0　²中", "<|endoftext|>", "'s", " the"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert list(np.frombuffer(ids, "<u4")) == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(docs, scratch):
    manifest = records.write_records(docs, f"file:{scratch}/tokens", tokenizer_file())
    rows = sorted(records.read_records(manifest).collect(), key=lambda r: r.key)
    expected = [i + b"\0\0\0\0" for i in Encoder(tokenizer_file()).encode([t for _, t in sorted(texts_of(docs).items())])]
    assert [bytes(r.ids) for r in rows] == expected
    assert [r.start for r in rows] == [0, *np.cumsum([len(i) // 4 for i in expected])[:-1]]
    first = manifest.orderBy("shard").first()
    assert records.read_record(first.path, 1) == (rows[1].key, expected[1])
    damaged = bytearray(records.frame(b"payload"))
    damaged[14] ^= 1
    import io

    with pytest.raises(ValueError):
        list(records.read_frames(io.BytesIO(damaged)))


def test_packing_keeps_every_token_once(docs):
    ids = dict(zip(texts_of(docs), Encoder(tokenizer_file()).encode(texts_of(docs).values()), strict=True))
    pieces = sorted(packing.pack(docs, tokenizer_file()).collect(), key=lambda r: (r.sequence_id, r.offset))
    whole: dict[int, int] = {}
    ends: dict[int, int] = {}
    for p in pieces:
        own = (ids[p.doc_id] + b"\0\0\0\0")[4 * p.start : 4 * (p.start + p.length)]
        assert zlib.crc32(own) == p.ids_crc32 and p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
        whole[p.doc_id] = whole.get(p.doc_id, 0) + p.length
    assert whole == {k: len(v) // 4 + 1 for k, v in ids.items()} and max(ends.values()) <= 1024
    assert packing.pack(empty(docs), tokenizer_file()).count() == 0


def test_main_text_of_pages(spark):
    # made-up pages; the last one has no article element and a comment section
    page = "<html><title>x</title><nav><a>Home</a> <a>News</a></nav><div class='ad'>Buy now</div><article><h1>Big &amp; new</h1><p>One  <b>two</b> three.<p>Four.</article><footer>&copy; all</footer>"
    plain = "<nav><a>Home</a></nav><div><p>Text of the page, long enough.</p><aside>Read more</aside><p>End.</p></div><div id='comments'><p>first!</p></div>"
    pages = spark.createDataFrame([(1, "u", page), (2, None, plain), (3, "u", None), (4, "u", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extraction.extract(pages).collect()}
    assert found == {1: "Big & new\nOne two three.\nFour.", 2: "Text of the page, long enough.\nEnd.", 3: "", 4: ""}


def test_classifier_on_held_out_rows(spark):
    rows = [(i, " ".join(words(i, 40)) if i % 3 else " ".join(w + "$$" for w in words(i, 40)), "en", f"s{i % 4}", 1) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = docs.where("doc_id < 200").selectExpr("doc_id", "int(doc_id % 3 != 0) AS quality")
    found = {r.doc_id: r.kept for r in cotraining.score(docs, labels, rounds=1).collect()}
    assert sum(found[i] == (i % 3 != 0) for i in range(200, 400)) >= 190


def test_few_training_rows_take_few_tasks(spark, monkeypatch):
    tasks, fit = [], cotraining._fit
    monkeypatch.setattr(cotraining, "_fit", lambda rows, *args, **settings: tasks.append(rows.rdd.getNumPartitions()) or fit(rows, *args, **settings))
    texts = [(i, " ".join(words(i, 20)) + " $$" * (i % 2), "en", "s") for i in range(120)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string").repartition(40)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    with_many = {"spark.sql.files.openCostInBytes": "1g", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in with_many}
    try:
        for k, v in with_many.items():
            spark.conf.set(k, v)
        assert cotraining.score(docs, labels, rounds=1).count() == 120
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(tasks) == 5 and max(tasks) <= 4


def test_every_source_and_verdict_teaches(spark):
    # source a has nearly all rows and the clearest odds; b and c have a few rows each
    rows = spark.range(30_000).selectExpr(
        "id AS doc_id", "xxhash64(id) AS _turn", "CASE WHEN id < 20 THEN 'b' WHEN id < 40 THEN 'c' ELSE 'a' END AS _source",
        "IF(id % 2 = 0, 1, -1) * CASE WHEN id < 40 THEN 4D WHEN id % 4 < 2 THEN 9D ELSE 1D END AS odds",
    )
    found = {(r["_source"], r["_label"]): r["count"] for r in cotraining.surest(rows, "odds").groupBy("_source", "_label").count().collect()}
    assert set(found) == {(s, v) for s in "abc" for v in (0.0, 1.0)}
    assert all(found["a", v] == pytest.approx(1500, rel=0.05) for v in (0.0, 1.0))


def test_edited_digest_matches_python(spark, docs):
    rows = sketch.with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id", ["text"], {"n": F.length("text")}, block=4).collect()
    texts = sorted(texts_of(docs).items())
    following = {k: texts[(i + 1) % len(texts)][1] for i, (k, _) in enumerate(texts)}
    assert {r.doc_id: hashlib.md5(r.next_text.encode()).digest() for r in rows} == {k: hashlib.md5(t.encode()).digest() for k, t in following.items()}


@pytest.mark.parametrize("labelled", [0, 1, 2, 3, 9])
def test_scores_from_few_labels_after_an_observed_write(spark, docs, scratch, labelled):
    seen = Observation()
    docs.select("doc_id").observe(seen, F.count("*").alias("n")).write.parquet(f"{scratch}/observed")
    assert seen.get["n"] == docs.count()
    labels = spark.createDataFrame([(i, i % 2) for i in range(labelled)], "doc_id long, quality int")
    found = cotraining.score(docs, labels, rounds=1).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)


def test_topic_classes_keep_the_article():
    scores = extraction.Scores()
    body = "<p>" + "Some words of a made-up story. " * 8 + "</p>"
    text = extraction.main_text(f"<article>{body}</article>", scores)
    for name in ("post category-search", "tag-legal", "hentry post-share type-post"):
        for page in (f"<article class='{name}'>{body}<nav>Home About</nav></article>", f"<div class='{name}'><article>{body}<div class='share-buttons'>Share this</div></article></div>", f"<div class='{name}'>{body}</div>"):
            assert extraction.main_text(page, scores) == text, page
    assert extraction.main_text(f"<article>{body}</article><article class='comment'>{body}</article>", scores) == text


def test_followers_with_far_ids(spark):
    # 5,000 close ids, some crowded ones and two that are far from all others
    ids = [*range(0, 15_000, 3), *range(40_000, 40_400), -(2**60), 2**62]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(4)
    found = sketch.with_next(rows, "doc_id", ["text"], {}, block=64)
    ordered = sorted(ids)
    assert {r.doc_id: r.next_text for r in found.collect()} == {a: f"t{b}" for a, b in zip(ordered, ordered[1:] + ordered[:1], strict=True)}
    borders = sorted({*ordered[:: len(ordered) // sketch.QUANTILES], ordered[-1]})
    sizes = rows.groupBy(sketch._spread(F.col("doc_id"), borders, len(ids), 2)).count().agg(F.max("count")).first()[0]
    assert sizes <= 12
    one = sketch.with_next(rows.where("doc_id = 3"), "doc_id", ["text"], {}).collect()
    assert [(r.doc_id, r.next_text) for r in one] == [(3, "t3")]
    assert sketch.with_next(rows.where("doc_id = 4"), "doc_id", ["text"], {}).count() == 0


def test_fingerprints_estimate_the_exact_resemblance(spark):
    base = words(1, 3000)
    rows = []
    for i, share in enumerate([0, 5, 20, 60, 100]):  # every so many of 100 words are others
        other = words(50 + i, 3000)
        rows.append((i, " ".join(base), " ".join(o if k % 3000 < 30 * share else w for k, (w, o) in enumerate(zip(base, other, strict=True)))))
    shingles = lambda t: {tuple(t.split(" ")[k : k + 5]) for k in range(len(t.split(" ")) - 4)}
    found = spark.createDataFrame(rows, "i int, a string, b string").select(
        "a", "b", sketch.resemblance(sketch.sketch(F.col("a")), sketch.sketch(F.col("b"))).alias("likeness"),
        sketch.distinct_shingles(sketch.sketch(F.col("b"))).alias("n"),
        sketch.containment(sketch.sketch(F.col("a")), sketch.sketch(F.col("b"))).alias("inside"),
    )
    for r in found.collect():
        a, b = shingles(r.a), shingles(r.b)
        assert r.likeness == pytest.approx(len(a & b) / len(a | b), abs=0.15)
        assert r.n == pytest.approx(len(b), rel=0.3)
        assert r.inside == pytest.approx(len(a & b) / len(a), abs=0.2)
