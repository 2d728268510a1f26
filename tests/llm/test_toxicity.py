"""The toxicity network: gradients against differences, held-out rows, and odd texts. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from scoremart.llm import toxicity as tx


def test_gradients_match_differences():
    network, rng = tx.Network.start(1), np.random.default_rng(0)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    inputs, windows, error = rng.normal(0, 1, (2, 9, 3 * tx.STATES)), rng.integers(0, 9, (4, 6)), rng.normal(size=4)
    kept = []
    network.forward(inputs, windows, kept)
    grads, to_inputs = network.backward(error, kept)
    summed = np.zeros_like(inputs)
    for direction in (0, 1):
        np.add.at(summed[direction], windows.T, to_inputs[direction])

    def slope(array, at):
        before, found = array[at], []
        for change in (1e-3, -1e-3):
            array[at] = before + change
            found.append((network.forward(inputs, windows) * error).sum())
        array[at] = before
        return (found[0] - found[1]) / 2e-3

    for name in ("back", "attention", "out", "level"):
        weights = network.weights[name]
        for _ in range(5):
            at = tuple(rng.integers(0, size) for size in weights.shape)
            assert slope(weights, at) == pytest.approx(grads[name][at], rel=1e-2, abs=2e-4)
    for _ in range(10):
        at = (rng.integers(0, 2), rng.integers(0, 8), rng.integers(0, 3 * tx.STATES))
        assert slope(inputs, at) == pytest.approx(summed[at], rel=1e-2, abs=2e-4)


def test_windows_cover_every_word_and_fill_up():
    sizes = np.array([0, 5, 32, 33, 48, 49, 100])
    numbers = np.arange(sizes.sum())
    windows, row = tx.cut_windows(numbers, sizes, -1)
    assert row.tolist() == [0, 1, 2, 3, 3, 4, 4, 5, 5, 5, 6, 6, 6, 6, 6, 6]
    assert set(windows.ravel()) == {-1, *numbers}
    assert (np.diff(windows[-2:], axis=0)[0][:10] == tx.STRIDE).all()


def _corpus(n: int) -> list[tuple]:
    """Documents of random words; toxic ones hold a few made-up insults."""
    chance = random.Random(3)
    words = ["".join(chance.choice("abcdefgh") for _ in range(chance.randint(2, 6))) for _ in range(300)]
    rows = []
    for i in range(n):
        text, toxic = [chance.choice(words) for _ in range(chance.randint(5, 200))], i % 4 == 0
        for _ in range(3 if toxic else 0):
            text.insert(chance.randrange(len(text)), chance.choice(["Zorkface", "gribbler", "wuzzlebrain"]))
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_held_out_documents_and_odd_texts(spark):
    rows = _corpus(900)
    long = " ".join(["calm words"] * 30_000)
    odd = [(2001, None), (2002, ""), (2003, "123 !!"), (2004, long), (2005, f"{long} zorkface gribbler {long}"), (None, "abc"), (5, rows[5][1]), (2006, "x" * 70_000)]
    documents = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string").selectExpr("*", "1 as score", "'x' as raw")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(3000, None)], "doc_id long, toxic int")
    network = tx.learn_toxicity(documents, labels)
    found = tx.score_toxicity(documents, network).toPandas()
    assert found.columns.tolist() == ["doc_id", "held_out", "score", "predicted"]
    assert len(found) == len(rows) + len(odd) and found["score"].between(0, 1).all()
    kept = found[found["held_out"] & (found["doc_id"] < 900)]
    assert 200 < len(kept) < 400
    assert (kept["predicted"] == (kept["doc_id"] % 4 == 0)).mean() > 0.97
    found = found.set_index("doc_id")
    assert found.loc[2001, "score"] == found.loc[2002, "score"] == found.loc[2003, "score"]
    assert found.loc[2005, "predicted"] == 1 and found.loc[2004, "predicted"] == 0
    assert found.loc[5, "score"].nunique() == 1


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert tx.score_toxicity(some, tx.learn_toxicity(some, labels.limit(0))).first()["score"] == 0.5
    assert tx.score_toxicity(some, tx.learn_toxicity(some, labels)).first()["predicted"] == 0
    assert tx.score_toxicity(none, tx.learn_toxicity(none, labels)).count() == 0
