"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

import random
from collections import Counter
from itertools import pairwise

from scoremart.llm.spelling import letter_runs, lower_ascii, meeting_keys, prefix_and_pivots, spelling_variants


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _edits(word: str, letters: str):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters if c != word[i])


def test_every_edit_meets():
    chance = random.Random(5)
    for _ in range(150):
        word = "".join(chance.choice("aab") for _ in range(chance.randint(4, 9)))
        frequency = Counter({a + b: chance.randint(1, 3) for a in "ab" for b in "ab"})

        def keys(w, of_pivots, frequency=frequency):
            return {k for at in prefix_and_pivots(w, frequency)[of_pivots] for k in meeting_keys(w, at, of_pivots)}

        for other in _edits(word, "abc"):
            if len(other) >= 4:
                assert keys(word, True) & keys(other, False) or keys(other, True) & keys(word, False), (word, other)


def test_pivots_do_not_overlap_and_are_the_lightest():
    frequency = {"ab": 9, "bc": 1, "cd": 2, "de": 8, "ef": 3}
    assert prefix_and_pivots("abcdef", frequency) == ([1, 2, 4], [1, 4])
    for word in ("aaaa", "ababab"):
        prefix, pivots = prefix_and_pivots(word, {})
        assert pivots[1] - pivots[0] >= 2 and set(pivots) <= set(prefix)


def _expected(texts: list[str | None]) -> set[tuple]:
    counts = Counter(word for text in texts for word in letter_runs(lower_ascii(text or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in counts if _near(w, o)] for w in counts}
    form = {w: min(near[w], key=lambda o: (-counts[o], o)) for w in counts if near[w]}
    form = {w: o for w, o in form.items() if counts[o] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_equals_comparison_of_all_pairs(spark):
    chance = random.Random(2)
    words = ["".join(chance.choice("abcé") for _ in range(chance.randint(5, 8))) for _ in range(60)]
    chain = ["grobnik", "grobnick", "grobnicks", "grobnickso"]
    words += [*(chance.choice(list(_edits(w, "abé"))) for w in words)]
    texts = [" ".join(chance.choices(words, k=400)) for _ in range(20)]
    texts += [" ".join([w] * (5 * 6**i)) for i, w in enumerate(reversed(chain))]
    texts += [None, "", "123", "ÀÉgrob_nik GROBNIK,Grobnik", texts[0], "ünïcode " * 5, "z" * 5000]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "word long, text string")
    found = {tuple(r) for r in spelling_variants(documents).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert found == _expected(texts)
    roots = {r[0]: r[2] for r in found}
    assert all(roots[a] == roots[b] == "grobnik" for a, b in pairwise(chain))


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
