"""Toxicity scores by a bidirectional gated recurrent network with attention pooling, trained in numpy.

A text is read in overlapping windows of words. A word's input is a hashed embedding of the word and the average of those of its
three-letter parts. One network reads each window forwards, one backwards; attention weighs their states, and a linear
layer gives the window's score. A text's score is that of its most toxic window, turned into a probability on
labelled texts that the network was not trained on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremart.llm.spelling import LONG_TEXT
from scoremart.llm.text import mix, span_hashes

SAMPLE = 6000
TRAINED_WINDOWS = 40_000
THRESHOLD = 0.7
WINDOW, STRIDE = 32, 16
DIMENSIONS, STATES = 8, 8
WORD_BUCKETS, PART_BUCKETS = 1 << 14, 1 << 10
LEAST_SEEN = 20
STEPS, BATCH, RATE = 300, 256, 0.05
WINDOWS_AT_ONCE = 512
WORDS_AT_ONCE = 200_000
REMEMBERED = 150_000

# Letters in a row are a word; longer rows make several.
WORD = re.compile(r"[^\W\d_]{1,24}")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def hashed_parts(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word, buckets of its three-letter parts, and where each word's parts begin."""
    data = np.frombuffer("".join(f"<{word}>" for word in words).encode(), np.uint8)
    starts, ends = np.flatnonzero(data == ord("<")), np.flatnonzero(data == ord(">")) + 1
    own = span_hashes(data, starts, ends) % np.uint64(WORD_BUCKETS)
    begins = np.concatenate([[0], np.cumsum(ends - starts - 2)])
    at = np.arange(begins[-1]) + 2 * np.repeat(np.arange(len(words)), ends - starts - 2)
    codes = data.astype(np.uint64)
    parts = mix(codes[at] << np.uint64(16) | codes[at + 1] << np.uint64(8) | codes[at + 2]) % np.uint64(PART_BUCKETS)
    return own.astype(np.int64), parts.astype(np.int64), begins


@dataclass
class Network:
    """Weights, named as in forward; the first axis of gates, bias and back is the reading direction."""

    weights: dict[str, np.ndarray]
    slope: float = 1.0
    offset: float = 0.0
    known: dict[str, int] = field(default_factory=dict)
    inputs: np.ndarray | None = None

    @classmethod
    def start(cls, seed: int = 7) -> Network:
        random = np.random.default_rng(seed)

        def normal(scale: float, *shape: int) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        weights = {
            "words": normal(0.3, WORD_BUCKETS, DIMENSIONS),
            "parts": normal(0.6, PART_BUCKETS, DIMENSIONS),
            "gates": normal(0.2, 2, 2 * DIMENSIONS, 3 * STATES),
            "bias": np.zeros((2, 3 * STATES), np.float32),
            "back": normal(0.2, 2, STATES, 3 * STATES),
            "attention": normal(0.2, 2 * STATES),
            "out": normal(0.2, 2 * STATES),
            "level": np.zeros(1, np.float32),
        }
        return cls(weights)

    def embed(self, own: np.ndarray, parts: np.ndarray, begins: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(self.weights["parts"][parts], begins[:-1]) if len(own) else np.zeros((0, DIMENSIONS), np.float32)
        return np.hstack([self.weights["words"][own], sums / np.diff(begins)[:, None].astype(np.float32)])

    def gate_inputs(self, embedded: np.ndarray) -> np.ndarray:
        """What each word adds to the gates, in both directions; the last row is for places without a word, which change no state."""
        made = embedded @ self.weights["gates"] + self.weights["bias"][:, None]
        none = np.zeros((2, 1, 3 * STATES), np.float32)
        none[:, :, :STATES] = 30
        return np.concatenate([made, none], axis=1)

    def forward(self, inputs: np.ndarray, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Score of each window, a row of word numbers. Keeps what backward needs, if asked."""
        w, order, n = self.weights, windows.T, STATES
        states = np.zeros((len(order), 2, len(windows), n), np.float32)
        state = np.zeros((2, len(windows), n), np.float32)
        for t in range(len(order)):
            given = np.stack([inputs[0][order[t]], inputs[1][order[-1 - t]]])
            past = state @ w["back"]
            update, reset = np.split(_sigmoid(given[..., : 2 * n] + past[..., : 2 * n]), 2, axis=-1)
            new = np.tanh(given[..., 2 * n :] + reset * past[..., 2 * n :])
            if keep is not None:
                keep.append((state, update, reset, new, past[..., 2 * n :]))
            state = new + update * (state - new)
            states[t] = state
        both = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)
        focus = np.where(order == inputs.shape[1] - 1, np.float32(-1e4), both @ w["attention"])
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tb,tbs->bs", focus, both)
        if keep is not None:
            keep.append((both, focus, pooled))
        return pooled @ w["out"] + w["level"]

    def backward(self, error: np.ndarray, kept: list) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights after the embeddings, and of the gate inputs at each place, from those of the scores."""
        w, n = self.weights, STATES
        both, focus, pooled = kept.pop()
        to_pooled = error[:, None] * w["out"]
        to_focus = np.einsum("bs,tbs->tb", to_pooled, both)
        to_focus = focus * (to_focus - (focus * to_focus).sum(axis=0))
        to_both = focus[..., None] * to_pooled + to_focus[..., None] * w["attention"]
        to_states = np.stack([to_both[..., :n], to_both[::-1, :, n:]], axis=1)
        grads = {"out": pooled.T @ error, "level": error.sum(keepdims=True), "attention": np.einsum("tb,tbs->s", to_focus, both), "back": np.zeros_like(w["back"])}
        to_inputs = np.zeros((2, len(kept), len(error), 3 * n), np.float32)
        carried = np.zeros_like(to_states[0])
        for t in range(len(kept) - 1, -1, -1):
            state, update, reset, new, past = kept[t]
            carried = carried + to_states[t]
            to_new = carried * (1 - update) * (1 - new * new)
            to_update = carried * (state - new) * update * (1 - update)
            to_reset = to_new * past * reset * (1 - reset)
            to_past = np.concatenate([to_update, to_reset, to_new * reset], axis=-1)
            given = np.concatenate([to_update, to_reset, to_new], axis=-1)
            to_inputs[0, t], to_inputs[1, -1 - t] = given
            grads["back"] += state.transpose(0, 2, 1) @ to_past
            carried = carried * update + to_past @ w["back"].transpose(0, 2, 1)
        return grads, to_inputs

    def numbers(self, words: list[str]) -> np.ndarray:
        """Numbers of words in the table of gate inputs, which grows by those not met before."""
        new = [word for word in set(words) if word not in self.known]
        if self.inputs is None or len(self.known) + len(new) > REMEMBERED:
            self.known, new, self.inputs = {}, list(set(words)), np.zeros((2, 0, 3 * STATES), np.float32)
        if new or not self.inputs.shape[1]:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.inputs = np.concatenate([self.inputs[:, :-1], self.gate_inputs(self.embed(*hashed_parts(new)))], axis=1)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def text_scores(self, texts: list[str]) -> np.ndarray:
        """Score of the most toxic window of each text. A text without words is one empty window."""
        best = np.full(len(texts), -np.inf)
        held, rows = [], []
        for i, text in enumerate(texts):
            for words in word_runs(text):
                held.append(words)
                rows.append(i)
                if sum(map(len, held)) >= WORDS_AT_ONCE:
                    self._score(held, rows, best)
                    held, rows = [], []
        self._score(held, rows, best)
        return best

    def _score(self, runs: list[list[str]], rows: list[int], best: np.ndarray) -> None:
        sizes = np.array([len(words) for words in runs], np.int64)
        numbers = self.numbers([word for words in runs for word in words])
        none = self.inputs.shape[1] - 1
        windows, row = cut_windows(numbers, sizes, none)
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            some = slice(at, at + WINDOWS_AT_ONCE)
            np.maximum.at(best, np.array(rows)[row[some]], self.forward(self.inputs, windows[some]))

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * scores + self.offset)


def word_runs(text: str) -> Iterator[list[str]]:
    """The words of a text, in lower case; those of a long text in portions that share a window."""
    if len(text) < LONG_TEXT:
        yield WORD.findall(text.lower())
        return
    held: list[str] = []
    for found in WORD.finditer(text.lower()):
        held.append(found[0])
        if len(held) == WORDS_AT_ONCE:
            yield held
            held = held[-WINDOW:]
    yield held


def cut_windows(numbers: np.ndarray, sizes: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over each run of words, at least one for each, filled up with `none`; and each window's run."""
    counts = 1 + np.maximum(0, sizes - WINDOW + STRIDE - 1) // STRIDE
    row = np.repeat(np.arange(len(sizes)), counts)
    first = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    place = first[:, None] + np.arange(WINDOW)
    inside = place < sizes[row][:, None]
    at = np.where(inside, place + (np.cumsum(sizes) - sizes)[row][:, None], 0)
    return np.where(inside, numbers[at] if len(numbers) else none, none), row


def _added(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows and the sums of their values."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    new = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    return rows[new], np.add.reduceat(values[order], new)


def train(windows: list[list[str]], labels: list[int], seed: int = 7) -> Network:
    """Trains on windows of words by stochastic gradient descent with a rate for each weight."""
    network, random = Network.start(seed), np.random.default_rng(seed)
    vocabulary = {word: i for i, word in enumerate(sorted({word for words in windows for word in words}))}
    own, parts, begins = hashed_parts(list(vocabulary))
    none = len(vocabulary)
    numbers = np.array([[vocabulary[word] for word in words] + [none] * (WINDOW - len(words)) for words in windows]).reshape(-1, WINDOW)
    y, w = np.array(labels, np.float32), network.weights
    # A rare word says more about its document than about toxicity, so only its parts count.
    seen = np.bincount(own[numbers[numbers < none]], minlength=WORD_BUCKETS)
    common = seen >= LEAST_SEEN
    w["words"][~common] = 0
    squares = {name: np.full_like(x, 1e-6) for name, x in w.items()}

    def step(name: str, grad: np.ndarray, rows=slice(None)) -> None:
        squares[name][rows] += grad * grad
        w[name][rows] -= RATE * grad / np.sqrt(squares[name][rows])

    batches = max(1, len(y) // BATCH)
    for _ in range(-(-STEPS // batches)):
        for some in np.array_split(random.permutation(len(y)), batches):
            used, place = np.unique(np.append(numbers[some], none), return_inverse=True)
            used, place = used[:-1], place[:-1].reshape(len(some), WINDOW)
            sizes = np.diff(begins)[used]
            edges = np.concatenate([[0], np.cumsum(sizes)])
            some_parts = parts[np.repeat(begins[:-1][used] - edges[:-1], sizes) + np.arange(edges[-1])]
            embedded = network.embed(own[used], some_parts, edges)
            kept: list = []
            scores = network.forward(network.gate_inputs(embedded), place, kept)
            grads, to_inputs = network.backward((_sigmoid(scores) - y[some]) / np.float32(len(some)), kept)
            at, sums = _added(place.T.ravel(), to_inputs.transpose(1, 2, 0, 3).reshape(place.size, -1))
            sums = sums[at < len(used)].reshape(-1, 2, 3 * STATES).transpose(1, 0, 2)
            grads |= {"gates": embedded.T @ sums, "bias": sums.sum(axis=1)}
            to_embedded = (sums @ w["gates"].transpose(0, 2, 1)).sum(axis=0)
            for name, grad in grads.items():
                step(name, grad)
            if len(used):
                rows, grad = _added(own[used], to_embedded[:, :DIMENSIONS])
                step("words", grad * common[rows][:, None], rows)
                rows, grad = _added(some_parts, np.repeat(to_embedded[:, DIMENSIONS:] / sizes[:, None].astype(np.float32), sizes, axis=0))
                step("parts", grad, rows)
    return network


def calibrate(network: Network, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
    """Fits slope and offset of the probabilities by weighted logistic regression, with a small pull to a slope of 1."""
    x = np.column_stack([scores, np.ones(len(scores))])
    found, pull = np.array([1.0, 0.0]), np.diag([0.1, 0.01])
    for _ in range(50):
        p = _sigmoid(np.clip(x @ found, -30, 30))
        slope = x.T @ (weights * (p - labels)) + pull @ (found - [1, 0])
        found = found - np.clip(np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + pull, slope), -1, 1)
    network.slope, network.offset = max(0.0, float(found[0])), float(found[1])


def _window_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for words in word_runs(text.as_py()):
                found = [" ".join(words[i : i + WINDOW]) for i in range(0, max(1, len(words) - WINDOW + STRIDE), STRIDE)]
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(found), pa.int32()), pa.array(found, pa.string())], ["label", "words"])


def raw_scores(texts: DataFrame, network: Network, *columns: str) -> DataFrame:
    """Adds the score of the most toxic window (raw) to the given columns of texts (text)."""
    trained = texts.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = trained.value.text_scores([text or "" for text in batch.column(len(columns)).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], [*columns, "raw"])

    rows = texts.select(*columns, F.col("text").cast("string"))
    return rows.mapInArrow(run, rows.drop("text").schema.add("raw", "double"))


def learn_toxicity(documents: DataFrame, labels: DataFrame, size: int = SAMPLE, windows: int = TRAINED_WINDOWS) -> Network:
    """Trains on labelled documents (labels: doc_id, toxic) that are not held out.

    At most size documents take part, half of them toxic if there are as many; the network sees at most `windows` of their
    windows. A fifth of the documents sets the probabilities, weighted to the share of toxic documents among all labels.
    Without labels of both kinds every text gets the same score.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", F.col("toxic").cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(totals) < 2:
        network = Network.start()
        network.slope, network.offset = 0.0, {0: -4.0, 1: 4.0}.get(next(iter(totals), None), 0.0)
        return network
    chosen = [known.where(F.col("label") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size // 2) for kind in (0, 1)]
    chosen = chosen[0].union(chosen[1]).withColumn("kept", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0).checkpoint()
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    read = texts.where("not kept").select("label", "text").mapInArrow(_window_texts, "label int, words string").where("words != ''")
    rows = [r for kind in (0, 1) for r in read.where(F.col("label") == kind).orderBy(F.xxhash64("words"), "words").limit(windows // 2).collect()]
    network = train([r["words"].split(" ") for r in rows], [r["label"] for r in rows])

    found = raw_scores(texts.where("kept"), network, "label").toPandas()
    sizes = found["label"].value_counts()
    weights = found["label"].map({kind: totals[kind] / n for kind, n in sizes.items()}).to_numpy(float)
    if len(found):
        calibrate(network, found["raw"].to_numpy(), found["label"].to_numpy(float), weights * len(found) / weights.sum())
    return network


def score_toxicity(documents: DataFrame, network: Network, threshold: float = THRESHOLD) -> DataFrame:
    """Scores each whole text of documents (doc_id, text): doc_id, held_out, score from 0 to 1, predicted 0 or 1.

    A NULL or empty text, or one without letters, is scored as an empty window. Every input row gives one row.
    """
    found = raw_scores(documents.select(F.col("doc_id").cast("long"), "text"), network, "doc_id")
    score = 1 / (1 + F.exp(-(network.slope * F.col("raw") + network.offset)))
    found = found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score.alias("score"))
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
