"""Spelling variants: the words of a corpus that differ in one letter, found through pivotal grams.

1. Words are counted over all texts.
2. Every word has its bigrams put in order of rarity. The rarest three are its prefix. Two of them that do not overlap, the
   lightest pair by dynamic programming, are its pivots.
3. One edit spares at least one pivot. Of two words that differ by one edit, the one whose prefix ends earlier in the
   order has a pivot in the other's prefix, at a place that differs by one at most. Pivots meet prefix grams in a join on
   the gram, its place and the letters that must be the same around it.
4. The pairs left over are compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 6
LEAST_COUNT = 5
# A form is this many times as frequent as its variant.
FORM_RATIO = 5
PREFIX = 3
NEAR_LETTERS = 3
WORDS_AT_ONCE = 200_000
LONG_TEXT = 1 << 20

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")


def lower_ascii(text: str) -> str:
    """Lower-cases A-Z only."""
    return text.encode().lower().decode()


def letter_runs(text: str) -> Iterator[str] | list[str]:
    """The words of a text; those of a long text one after the other."""
    return LETTERS.findall(text) if len(text) < LONG_TEXT else (found[0] for found in LETTERS.finditer(text))


def count_words(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of documents (text) and their number of occurrences (n), added up in each task before they move."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def out() -> pa.RecordBatch:
            kept = [(w, n) for w, n in counts.items() if len(w) >= least_length]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(letter_runs(lower_ascii(text.as_py())))
                if len(counts) >= WORDS_AT_ONCE:
                    yield out()
                    counts.clear()
        yield out()

    rows = documents.select(F.col("text").cast("string")).where("text is not null").mapInArrow(run, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def bigrams(word: str) -> list[str]:
    return [word[i : i + 2] for i in range(len(word) - 1)]


def prefix_and_pivots(word: str, frequency: dict[str, int]) -> tuple[list[int], list[int]]:
    """Places of the rarest grams of a word, ties with the last of them included, and of its two pivots among them."""
    grams = bigrams(word)
    ranks = [(frequency.get(gram, 0), gram) for gram in grams]
    last = sorted(ranks)[:PREFIX][-1]
    prefix = [i for i, rank in enumerate(ranks) if rank <= last]
    best = None  # lightest pair up to here
    lightest = None  # lightest gram that ends before the present one begins
    behind = 0
    for i in prefix:
        while prefix[behind] <= i - 2:
            if lightest is None or ranks[prefix[behind]] < ranks[lightest]:
                lightest = prefix[behind]
            behind += 1
        if lightest is not None and (best is None or ranks[i][0] + ranks[lightest][0] < ranks[best[0]][0] + ranks[best[1]][0]):
            best = [lightest, i]
    return prefix, best


def meeting_keys(word: str, at: int, is_pivot: bool) -> set[str]:
    """Keys on which a pivot and a prefix gram of two near words meet, with the gram at the given place of the word.

    One side of the gram is the same in both words. Of the other side, either the NEAR_LETTERS next to the gram are the same, or
    what lies beyond them; that begins one letter earlier or later where the words differ in length.
    """
    keys = set()
    for side, letters, begin in (("<", word, at), (">", word[::-1], len(word) - 2 - at)):
        near = begin + 2 + NEAR_LETTERS
        if len(letters) >= near:
            keys.add(side + letters[:near])
        for shift in (0,) if is_pivot else (-1, 0, 1):
            keys.add(f"{side}{letters[: begin + 2]}|{letters[near + shift :]}")
    return keys


def _gram_keys(frequency: dict[str, int], of_pivots: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, keys = [], []
            for word in batch.column(0).to_pylist():
                found = {key for at in prefix_and_pivots(word, frequency)[of_pivots] for key in meeting_keys(word, at, of_pivots)}
                words += [word] * len(found)
                keys += found
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(keys, pa.string())], ["word", "key"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """Ordered pairs (word, other) of words that differ by one inserted, deleted or replaced letter.

    words must hold each word once, of at least four letters. The table of bigram frequencies is bounded by the alphabet.
    """
    grams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    frequency = {r["gram"]: r["count"] for r in grams.groupBy("gram").count().collect()}

    def keyed(name: str, of_pivots: bool) -> DataFrame:
        rows = words.select("word").mapInArrow(_gram_keys(frequency, of_pivots), "word string, key string")
        return rows.select(F.xxhash64("key").alias("key"), F.col("word").alias(name))

    pivots, others = keyed("word", True), keyed("other", False)
    pairs = pivots.join(others, "key").where("word != other and abs(length(word) - length(other)) <= 1 and levenshtein(word, other, 1) = 1")
    return pairs.select("word", "other").union(pairs.select("other", "word")).distinct()


def spelling_variants(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Groups the words of documents (text) that are spelling variants of a more frequent word.

    Words are runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) with A-Z in lower case, of at least least_length letters
    (4 or more) and least_count occurrences. Two words are near if one inserted, deleted or replaced letter parts them. A
    word's form is its most frequent near word, ties going to the first in code-point order, if that is at least FORM_RATIO
    times as frequent. Its root is where following the forms ends.

    Returns word, form (NULL if none), root, n (occurrences), n_near (near words) and form_n. NULL and empty texts have no
    words; repeated rows count each time.
    """
    words = count_words(documents, least_length, least_count).checkpoint()
    near = near_words(words).join(words.toDF("other", "other_n"), "other")
    found = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    is_form = -F.col("best.n") >= FORM_RATIO * F.col("n")
    rows = words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")
    )
    rows = rows.checkpoint()
    # Each step along the forms multiplies the frequency, so the largest one bounds the steps; each join doubles those made.
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 0
    steps, made = 0, 1
    while least_count * FORM_RATIO**steps <= most:
        steps += 1
    while made < steps:
        onward = roots.toDF("root", "next")
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
        made *= 2
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
