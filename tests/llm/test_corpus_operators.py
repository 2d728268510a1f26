"""Corpus operators against brute force, libraries, exact round trips and held-out accuracy. All texts are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scoremart.llm import (
    decontaminate,
    fingerprints,
    language_id,
    line_dedup,
    ngram_join,
    page_text,
    piece_encoding,
    preferences,
    quality,
    token_counts,
)

DOCS = "doc_id long, text string, lang string, component_id string"


def words(n, seed):
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghij", k=r.randint(1, 7))) for _ in range(n)]


def texts():
    """Copies, near copies, repeated lines, NULL, blank and very long texts."""
    base = [words(60, s) for s in range(6)]
    out = [None, "", " \n\t ", "One two", "one TWO", "a b c d e", "A b c d e"]
    for i, w in enumerate(base):
        out += [" ".join(w), "\n".join([" ".join(w), f"end {i} of this short line"])]
        for k in range(5):
            near = list(w)
            near[7 * k + 3] = "changed"
            out.append(" ".join(near[: 60 - 2 * k]))
    out.append(" ".join(words(30_000, 99)))
    return out


def table(spark, rows):
    return spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(rows)], DOCS)


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def alike(a, b):
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


@pytest.mark.parametrize("block", [2000, 3])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", block)
    sets = [shingles(t) for t in texts()]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if alike(sets[i], sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r[0]: (r[1], r[2]) for r in ngram_join.ngram_components(table(spark, texts())).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = ngram_join.one_per_group(table(spark, texts()))
    assert kept.columns == DOCS.replace(" long", "").replace(" string", "").split(", ")
    assert {r[0] for r in kept.collect()} == set(group)


def test_lines_that_share_few_words_are_no_candidates(spark):
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2)) for n in (5, 30, 90, 150)]
    sets = [s for one in sets for s in (one, np.sort(np.append(one[len(one) // 5 :], one[:1])), np.sort(np.append(one[:1], ~one[1:])))]
    odd = line_dedup.parities(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    rows = [(i, 0, len(s), 0, *(int(o[i].view(np.int64)) for o in odd)) for i, s in enumerate(sets)]
    posts = spark.createDataFrame([(r,) for r in rows], "u struct<doc_id:long,line:int,n:int,pos:int,odd0:long,odd1:long>")
    found = line_dedup._candidates(posts.crossJoin(posts.toDF("v")).where("u.doc_id < v.doc_id and u.doc_id div 3 = v.doc_id div 3"))
    similar = {(i, i + 1) for i in range(0, 12, 3)}
    assert {(r["u"]["doc_id"], r["v"]["doc_id"]) for r in found.collect()} == similar


def test_repeated_lines_equal_brute_force(spark):
    expected, before = set(), []
    for i, text in enumerate(texts()):
        for k, line in enumerate((text or "").split("\n")):
            if s := shingles(line):
                if any(alike(s, b) for b in before):
                    expected.add((i, k))
                before.append(s)
    assert {tuple(r) for r in line_dedup.repeated_lines(table(spark, texts())).collect()} == expected
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table(spark, texts())).collect()}
    for i, text in enumerate(texts()):
        lines = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if (i, k) not in expected)
        assert left[i] == lines


def test_postings_of_a_part_leave_in_portions(monkeypatch):
    monkeypatch.setattr(line_dedup, "POSTINGS_AT_ONCE", 4)
    rows = np.zeros(12, line_dedup._POSTING)
    rows["key"], rows["doc_id"] = [7, 5, 7, 9, 7, 7, 3, 7, 7, 5, 7, 7], range(12)
    blob = b"".join(rows[name].tobytes() for name in rows.dtype.names)
    found = list(line_dedup._shared(iter([pa.RecordBatch.from_pydict({"part": [0], "rows": [blob]})])))
    assert max(batch.num_rows for batch in found) <= 4
    kept = sorted((row["key"], row["doc_id"]) for batch in found for row in batch.to_pylist())
    assert kept == sorted((int(r["key"]), int(r["doc_id"])) for r in rows if r["key"] in (5, 7))


def test_short_lines_go_when_their_words_came_before(spark):
    rows = ["See also\n\nold news", "see  ALSO\n\nnew news", "also see\nold\nSee also\n"]
    left = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.drop_repeated_lines(table(spark, rows)).collect()}
    assert left == {0: (rows[0], 0), 1: ("\nnew news", 1), 2: ("also see\nold\n", 1)}


def test_copies_leave_no_fragments(spark):
    one, two = " ".join(words(20, 600)), " ".join(words(20, 601))
    text = f"A title\n\n{one}\n\n{two}\n\nThe end"
    docs = table(spark, [text, text, f"{text}\n\u00a0", f"{text}\nNot quite", None, " "])
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.new_lines(spark, docs, "").collect()}
    assert left.pop(3).strip() == "Not quite"
    assert left == {0: text, 4: None, 5: " "}


def test_equal_lines_out_of_order_still_remove_what_stands_between(spark):
    line = words(30, 77)
    near = " ".join([*line[:-1], "changed"])
    docs = spark.createDataFrame([(9, " ".join(line)), (1, " ".join(line)), (5, near), (None, near)], "doc_id long, text string").coalesce(1)
    left = [(r["doc_id"], r["text"], r["n_removed"]) for r in line_dedup.drop_repeated_lines(docs).collect()]
    assert sorted(left, key=str) == [(1, " ".join(line), 0), (5, "", 1), (9, "", 1), (None, near, 0)]


def test_benchmark_items_are_found_whatever_their_case_and_punctuation(spark):
    item, other = words(20, 500), words(25, 501)
    long = [*words(3000, 502), *item, *words(50, 503)]
    edited = [*item[:19], "else"]
    docs = table(spark, [None, "", " ".join(long), "So: " + ", ".join(item).upper() + "!", " ".join(edited), " ".join(words(400, 504))])
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (10, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontaminate.benchmark_passages(docs, items).collect()}
    assert set(found) == {(2, 7), (3, 7), (4, 7)}
    assert (found[2, 7]["first_word"], found[2, 7]["n_words"], found[2, 7]["similarity"]) == (3000, 20, 1.0)
    assert {r[0] for r in decontaminate.drop_contaminated(docs, items).collect()} == {0, 1, 5}


ODD = ["", "\n", " ", "a" * 3000, "漢字" * 500, "é ß ﬁ 🙂\x00\t x", "don't  stop   now\r\n 12 34!!", "<|endoftext|> in the <s> text", "aaa aaaa aaaaa" + " " * 40 + "b"]


def test_token_counts_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = [None, *ODD, *texts()[1:]]
    found = {r["doc_id"]: r for r in token_counts.count_tokens(table(spark, rows), path).collect()}
    for i, text in enumerate(rows):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i]["n_tokens"], found[i]["n_bytes"], found[i]["over_limit"]) == (n, len((text or "").encode()), n > 1024)


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    library = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = library.SentencePieceProcessor(model_file=path)
    rows = [None, *ODD, *texts()[1:]]
    found = piece_encoding.decode_pieces(piece_encoding.encode_pieces(table(spark, rows), path), path).collect()
    assert len(found) == len(rows)
    for r in found:
        text = rows[r["doc_id"]] or ""
        assert (r["piece_ids"], r["decoded"]) == (library.encode(text), text)


def test_fingerprints_estimate_similarity_and_edited_texts_are_exact(spark):
    rows = texts()
    found = {r["doc_id"]: r for r in fingerprints.compare_edited(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(rows):
        text, after = text or "", rows[(i + 1) % len(rows)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (found[i]["n_chars"], found[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[i]["near_edited"] <= 1 and 0 <= found[i]["near_next"] <= 1
    assert found[0]["fingerprint"] == found[1]["fingerprint"] != found[3]["fingerprint"]


def test_page_text_keeps_the_article_and_drops_the_template(spark):
    article = "<html><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>Title &amp; more</h1><p>First\n  line<br>goes <b>on</b>.</p><div id=comments>Nice</div></article><footer>Foot"
    plain = "<div>Our site</div><p>{}</p><p>{}</p><script>var a='<p>x</p>'</script><div>Contact us today</div>"
    rows = [(1, "http://a/x/1", article), (2, "http://b/p/1", plain.format("One", "Two")), (3, "http://b/p/2", plain.format("Three", "Four")), (4, None, None), (5, "http://c/", "no tags")]
    found = {r["page_id"]: r["text"] for r in page_text.extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "Title & more\nFirst line goes on.", 2: "One\nTwo", 3: "Three\nFour", 4: "", 5: "no tags"}


def test_template_goes_whatever_its_share_and_copies_keep_their_text(spark):
    menu = "".join(f"<div>{x}</div>" for x in ("Start page", "All products", "Our team", "Write to us"))
    own = [[" ".join(words(9, 700 + 10 * i + k)) for k in range(3)] for i in range(4)]
    page = [menu + "".join(f"<p>{x}</p>" for x in lines) for lines in own]
    rows = [("a/1", page[0]), ("a/2", page[1])]
    rows += [(f"b/{i:02}", page[2] + f"<div>Seen {i} times</div>") for i in range(12)] + [("b/x", page[3])]
    rows += [("c/1", page[0]), ("c/2", page[0]), ("d/1", page[0]), ("d/1?print", page[0] + "<div>Print</div>")]
    rows += [("e/1", page[0]), ("e/1?by=a", page[0] + "<div>Sent by Ann</div>"), ("e/1?by=b", page[0] + "<div>Mail from Bo</div>"), ("e/2", page[1])]
    pages = spark.createDataFrame([(i, f"http://{u}", h) for i, (u, h) in enumerate(rows)], "page_id long, url string, html string")
    found = {r["url"][7:]: r["text"].split("\n") for r in page_text.extract_page_text(pages.repartition(5)).collect()}
    assert (found["a/1"], found["a/2"], found["b/x"], found["e/2"]) == (own[0], own[1], own[3], own[1])
    assert all(found[f"b/{i:02}"] == [*own[2], f"Seen {i} times"] for i in range(12))
    assert all(set(own[0]) <= set(found[u]) for u in ("c/1", "c/2", "d/1", "d/1?print", "e/1", "e/1?by=a", "e/1?by=b"))


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<article><p class=ad>Buy<p>One</p><p>Two</p></article>", ["One", "Two"]),
        ("<article><p>One<div><p class=ad>Buy <b>now</b></div>Two</article>", ["One", "Two"]),
        ("<article><ul><li class=ad>Buy<ul><li>a<li>b</ul>now<li>One</ul><p>Two</article>", ["One", "Two"]),
        ("<article><dl><dt class=ad>Buy<dd>One<dd class=ad><p>Buy<dt>Two</dl></article>", ["One", "Two"]),
        ("<article><table><tr class=ad><td>Buy<td>now<tr><td>One<td class=ad>Buy<table><tr><td>x<td>y</table><td>Two</table></article>", ["One", "Two"]),
        ("<article><div class=ad><p>Buy<p>now<div>or</div>never</div>One<span class=ad>Buy <span>x</span> y</span><p>Two</article>", ["One", "Two"]),
    ],
)
def test_elements_left_out_end_without_their_end_tag(html, lines):
    assert page_text.page_lines(html) == (lines, [True] * len(lines))


def test_preferences_share_one_prompt_and_mask_answers(spark):
    schema = "pair_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Good"), (2, 0, "user", "Same"), (3, 0, "user", "Alone")]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", None), (2, 0, "user", "Same")]
    (row,) = preferences.format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()
    assert row["n_shared"] == 1 and row["prompt"] == "<|im_start|>user\nHi<|im_end|>\n"
    (span,) = row["chosen_spans"]
    assert row["chosen"][span["start"] : span["end"]] == "Good<|im_end|>\n"
    (span,) = row["rejected_spans"]
    assert row["rejected"][span["start"] : span["end"]] == "<|im_end|>\n"


def test_models_learn_from_other_documents_than_they_are_measured_on(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = language_id.identify_languages(documents, language_id.learn_languages(documents)).where("held_out")
    right = found.join(documents.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    scores = quality.score_quality(documents, quality.learn_quality(documents, labels)).where("held_out").join(labels, "doc_id")
    means = dict(scores.groupBy("quality").agg(F.avg("score")).collect())
    assert means[1] > means[0] + 0.3


def test_texts_without_letters_have_no_language(spark):
    model = language_id.learn_languages(spark.createDataFrame([(i, *(("the cat and dog", "en"), ("der hund und die", "de"))[i % 2]) for i in range(80)], "doc_id long, text string, lang string"))
    found = {r["doc_id"]: r for r in language_id.identify_languages(table(spark, [None, "", "12 !?", "the dog and cat"]), model).collect()}
    assert [found[i]["lang_pred"] for i in range(4)] == ["und", "und", "und", "en"]
    assert [found[i]["score"] for i in range(3)] == [0, 0, 0]


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, []).where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for found in (
        ngram_join.ngram_components(docs),
        line_dedup.drop_repeated_lines(docs),
        decontaminate.benchmark_passages(docs, benchmark),
        fingerprints.compare_edited(docs),
        page_text.extract_page_text(pages),
        language_id.identify_languages(docs, language_id.learn_languages(docs)),
        quality.score_quality(docs, quality.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))),
    ):
        assert found.count() == 0


def test_article_parts_named_by_their_subject_stay():
    page = (
        "<article><h2 id='related-work'>Related work</h2><section id=social-history>History</section><p class='share-price'>Price</p>"
        "<div class='box ad'>Buy</div><div class=comments>Nice</div><p>End</p></article><div class='site-menu'>Menu</div>"
    )
    assert page_text.page_lines(page)[0] == ["Related work", "History", "Price", "End"]
