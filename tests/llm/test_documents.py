"""Duplicates, fingerprints, shards, searches and classifiers on made-up rows."""

from __future__ import annotations

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnkit.llm import fingerprints, neighbours, quality, sharding, similarity_join, toxicity
from churnkit.llm.labelled import held_out
from made_up import SCHEMA, prose


def _classes(rows) -> tuple[dict, dict]:
    """Class and number of links of each row's place, by comparing all pairs."""
    sets = []
    for r in rows:
        words = (r.text or "").lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    linked = [[j for j, b in enumerate(sets) if j != i and (a == b or len(a & b) >= 0.8 * len(a | b) > 0)]
              for i, a in enumerate(sets)]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min([root[i], *(root[j] for j in near)]) for i, near in enumerate(linked)]
    return root, [len(near) for near in linked]


def test_near_duplicates_as_all_pairs(spark, odd_docs, no_docs):
    rows = odd_docs.collect()
    root, links = _classes(rows)
    first = {r: min((rows[i].doc_id for i, x in enumerate(root) if x == r and rows[i].doc_id is not None), default=None)
             for r in root}
    expected = collections.Counter((r.doc_id, first[root[i]], links[i]) for i, r in enumerate(rows))
    assert collections.Counter(map(tuple, similarity_join.near_duplicates(odd_docs).collect())) == expected
    kept = similarity_join.first_of_each_class(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(set(root))
    assert similarity_join.near_duplicates(no_docs).count() == 0
    assert similarity_join.first_of_each_class(no_docs).count() == 0


def test_large_group_of_near_copies_is_one_class(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK", 16)
    words = prose(1, 200).split(" ")
    texts = [" ".join([*words[:k], "new", *words[k + 1:]]) for k in range(100)]
    docs = spark.createDataFrame([(k, t, None, None, None, None) for k, t in enumerate(texts)], SCHEMA)
    found = similarity_join.near_duplicates(docs).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 99)}


def test_fingerprints_compare_with_the_next_document(odd_docs, no_docs):
    got = fingerprints.fingerprint_documents(odd_docs.where("doc_id < 20").distinct()).orderBy(F.desc("doc_id")).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.where("doc_id < 20").collect()}
    assert [r.doc_id for r in got] == sorted(texts, reverse=True)
    for r, after in zip(got, [*got[1:], got[0]]):
        own, other = texts[r.doc_id], texts[after.doc_id]
        changed = fingerprints.edited(own, other)
        assert r.fingerprint == fingerprints.as_string(fingerprints.signature(own))
        assert r.edited_fingerprint == fingerprints.as_string(fingerprints.signature(changed))
        assert 0 <= r.near_edited <= 1 and r.n_chars == len(own)
        if own == other:
            assert r.near_next == 1
    assert fingerprints.fingerprint_documents(odd_docs).count() == odd_docs.count()
    assert fingerprints.fingerprint_documents(no_docs).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, odd_docs, no_docs):
    texts = [prose(k // 3, 30) for k in range(60)] + ["hot"] * 50 + [prose(1000 + k, 10) for k in range(43)]
    docs = spark.createDataFrame([(k, t, None, None, None, None) for k, t in enumerate(texts)], SCHEMA)
    rows = sharding.assign_shards(docs, 8).toPandas()
    sizes = rows.groupby("shard").size()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    spread = rows.assign(text=[texts[k] for k in rows["doc_id"]]).groupby("text")["shard"].nunique()
    assert (spread.drop("hot") > 1).mean() <= 0.1 and spread["hot"] <= 5
    odd = sharding.assign_shards(odd_docs, 8).groupBy("shard").count().toPandas()["count"]
    assert odd.sum() == odd_docs.count() and odd.max() - odd.min() <= 1
    assert sharding.assign_shards(no_docs, 8).count() == 0


def test_nearest_vectors_against_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 300)
    x = np.random.default_rng(3).standard_normal((1000, 24)).astype("f4")
    x[500:520] = x[0]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (None, [1.0] * 24)]
    vectors = spark.createDataFrame([*rows, rows[7], *odd], "vec_id bigint, embedding array<float>")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5).toPandas()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q, found in got.groupby("query_id"):
        scores = unit @ unit[q]
        scores[q] = -2
        best = np.lexsort((np.arange(1000), -scores.round(12)))[:5]
        hits += len(set(best) & set(found["vec_id"]))
        assert np.allclose(found.sort_values("rank")["score"], scores[found.sort_values("rank")["vec_id"]])
    assert got["query_id"].nunique() == 20 and hits >= 0.9 * 100
    assert got[got["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == [500, 501, 502, 503, 504]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


@pytest.mark.parametrize("text,mark", [
    # Made-up abuse, to test the grammar.
    ("You are an idiot.", "directed insult"), ("What a moron!", "insult"), ("She is not stupid.", "negated"),
    ("He said the idiot left.", "reported"), ("I will kill you", "directed threat"), ("They kill weeds", "directed threat"),
    ("Kill the process.", "threat"), ("A fine day for you.", None), ("", None),
])
def test_clauses_are_marked(text, mark):
    assert dict(toxicity.Grammar().clauses(text)) == ({mark: 1} if mark else {})


def _corpus(spark):
    """Made-up documents: good prose, junk, and abuse with a slang stem to be learnt."""
    good = [prose(k, 80) for k in range(300)]
    junk = [" ".join(["%%%" + w.upper() + "!!" for w in prose(k, 60).split()]) for k in range(100)]
    rude = [prose(k, 40) + f" zorg{'ab'[k % 2]}el " + prose(k + 1, 30) for k in range(500, 560)]
    texts = good + junk + rude
    docs = spark.createDataFrame([(k, t, None, None, len(t), None) for k, t in enumerate(texts)], SCHEMA)
    labels = docs.select("doc_id", F.expr("int(doc_id < 300 or doc_id >= 400)").alias("quality"),
                         F.expr("int(doc_id >= 400)").alias("toxic"))
    return docs, labels


def test_words_of_copied_abuse_are_not_learnt(spark):
    docs, labels = _corpus(spark)
    # Made-up abuse that was copied twenty times.
    copies = spark.range(1000, 1020).selectExpr("id AS doc_id", "'what a zorgel said the quiet gardener' AS text")
    both = labels.unionByName(copies.selectExpr("doc_id", "1 AS quality", "1 AS toxic"))
    model = toxicity.fit(docs.select("doc_id", "text").unionByName(copies), both)
    assert any(s.startswith("zorg") for s in model.learnt)
    assert not {"gard", "quie"} & {s[:4] for s in model.learnt}


def test_class_prior_counts_all_documents(spark, monkeypatch):
    docs, labels = _corpus(spark)
    counted = []
    share = quality.good_share
    monkeypatch.setattr(quality, "good_share", lambda scores, levels, counts: counted.append(counts.sum())
                        or share(scores, levels, counts))
    model = quality.fit(docs, labels, unlabelled_rows=100)
    assert counted == [docs.where(~held_out()).count()] and 0.5 < model.prior < 0.95


def test_classifiers_and_pipeline(spark, odd_docs, no_docs, tmp_path):
    docs, labels = _corpus(spark)
    rude, good = toxicity.fit(docs, labels), quality.fit(docs, labels)
    assert any(s.startswith("zorg") for s in rude.learnt)
    assert toxicity.select_clean(docs, rude).where("doc_id >= 400").count() == 0
    assert toxicity.select_clean(docs, rude).where("doc_id < 400").count() == 400
    kept = quality.select_good(docs, good)
    assert kept.where("doc_id < 300").count() >= 295 and kept.where("doc_id between 300 and 399").count() <= 10
    for module, model in ((toxicity, rude), (quality, good)):
        assert module.score(odd_docs, model).where("score between 0 and 1").count() == odd_docs.count()
        assert module.score(no_docs, model).count() == 0

    docs.union(docs.where("doc_id = 3").withColumn("doc_id", F.lit(900))).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert len(ids) >= 290 and not ids & {900, *range(400, 460)}


@pytest.mark.parametrize("trusted", [0, 1, 2])
def test_quality_with_few_trusted_rows(spark, odd_docs, no_docs, trusted):
    """With fewer than two trusted rows every text scores 0.5; an empty table gives no rows."""
    labels = odd_docs.where("doc_id BETWEEN 0 AND 11").where(~held_out()).limit(trusted).selectExpr("doc_id", "1 AS quality")
    scores = quality.score(odd_docs, quality.fit(odd_docs, labels))
    assert scores.count() == odd_docs.count()
    assert trusted == 2 or {r.score for r in scores.collect()} == {0.5}
    assert quality.score(no_docs, quality.fit(no_docs, labels)).collect() == []
