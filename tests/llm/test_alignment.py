"""Tokenizer alignment against a token-by-token version and both libraries. All texts are made up for the tests."""

import os
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scoremart.llm.alignment import LONG_TEXT, align_tokenizers

TEXTS = [
    "The quick brown fox, isn't it? 12,345.67", None, "", " ", "a", "<|endoftext|> and <s> are plain", "=" * 3000, "=== ==" * 40, "naïve Ünïcode Straße 日本語 🎉🎉",
    "already ▁ marked", "tab\tand\nlines  \n\n end ", "The quick brown fox", "The quick brown fox", "é combining ​", "word " * 20_000, "qzx" * 500,
]


def _files() -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _groups(text: str | None, a, b) -> list[tuple[list[int], list[int]]]:
    """Cuts both token lists wherever both have a token end."""
    if not text:
        return []
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    pieces = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if b"".join(pieces) != (" " + text).encode():
        return []
    ends_a, ends_b = list(accumulate(len(a.id_to_token(i)) for i in ids_a)), list(accumulate(map(len, pieces)))
    cuts, out = sorted(set(ends_a) & set(ends_b)), []
    i = j = 0
    for cut in cuts:
        group = ([], [])
        while i < len(ends_a) and ends_a[i] <= cut:
            group[0].append(ids_a[i])
            i += 1
        while j < len(ends_b) and ends_b[j] <= cut:
            group[1].append(ids_b[j])
            j += 1
        out.append(group)
    return out


def _expected() -> list[tuple]:
    files = _files()
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    groups = [_groups(text, a, b) for text in TEXTS]
    links = [Counter((x, y) for g in some for x in g[0] for y in g[1]) for some in groups]
    held = Counter(pair for some in links for pair in some)
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    out = []
    for i, (some, link) in enumerate(zip(groups, links, strict=True)):
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in some)
        out.append((
            i, sum(len(x) for x, _ in some), sum(len(y) for _, y in some), len(some), link.total(), sum(n for p, n in link.items() if held[p] == best[p[0]]),
            sum(n * held[p] for p, n in link.items()), sha256(shown.encode()).hexdigest() if shown else "",
        ))
    return out


@pytest.mark.parametrize("pairs_at_once", [1 << 22, 40])
def test_equals_token_by_token_alignment(spark, pairs_at_once):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' as pairs", "7 as row")
    found = align_tokenizers(documents.repartition(3), *_files(), pairs_at_once=pairs_at_once)
    assert sorted(map(tuple, found.collect())) == _expected()
    assert len(TEXTS[14]) > LONG_TEXT


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *_files()).collect() == []
