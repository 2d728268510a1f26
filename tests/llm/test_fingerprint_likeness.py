"""Likeness of fingerprints against the exact generalised Jaccard similarity. All texts are made up for the tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from scoremart.llm import fingerprints


def _similarity(a: str, b: str) -> float:
    a, b = Counter(a.split()), Counter(b.split())
    return (a & b).total() / (a | b).total() if a | b else 1.0


def _pairs() -> list[tuple[str, str]]:
    chance = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    pairs = [("the " * 800 + "cat", "the " * 900 + "dog"), ("x " * 300 + " ".join(words[:150]), "x " * 100 + " ".join(words[:150])), ("", ""), ("", "a b"), ("a b", "c d")]
    for share in (0.2, 0.5, 0.8, 0.95):
        for _ in range(12):
            base = chance.choices(words, weights=[1 / (i + 1) for i in range(500)], k=400)
            pairs.append((" ".join(base), " ".join(w if chance.random() < share else chance.choice(words) for w in base)))
    return pairs


def test_likeness_follows_the_weighted_similarity(spark):
    pairs = _pairs()
    rows = [(2 * i + side, text) for i, pair in enumerate(pairs) for side, text in enumerate(pair)]
    prints = {r["key"]: r["fingerprint"] for r in fingerprints.fingerprints(spark.createDataFrame(rows, "key long, text string"), "key").collect()}
    split = lambda p: [None if p[i : i + 8] == "-" * 8 else p[i : i + 8] for i in range(0, len(p), 8)]
    arrays = spark.createDataFrame([(i, split(prints[2 * i]), split(prints[2 * i + 1])) for i in range(len(pairs))], "i long, a array<string>, b array<string>")
    found = {r.i: r.likeness for r in arrays.select("i", fingerprints.likeness("a", "b").alias("likeness")).collect()}
    errors = [found[i] - _similarity(*pair) for i, pair in enumerate(pairs)]
    assert max(map(abs, errors)) < 0.25
    assert abs(sum(errors) / len(errors)) < 0.03
    assert sum(map(abs, errors)) / len(errors) < 0.07


def test_blank_and_long_texts(spark):
    texts = spark.createDataFrame([(1, None), (2, " \n" * 5000), (3, "a " * 100_000), (4, "a " * 100_000)], "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.compare_edited(texts.withColumn("term", F.lit("x")).withColumn("bin", F.lit(1))).collect()}
    assert found[1].fingerprint == found[2].fingerprint and found[1].near_next == 1.0
    assert found[3].fingerprint == found[4].fingerprint and found[3].near_next == 1.0 and found[2].near_next == 0.0
