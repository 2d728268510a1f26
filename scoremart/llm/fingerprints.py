"""Document fingerprints by consistent weighted sampling, in DataFrame operations only.

A text's terms are its words, weighted by their number of occurrences. The occurrences of a term are dealt over SAMPLES bins by a
hash of the term and the number of the occurrence, so that a frequent word counts in many bins. In each bin, a term gets
gamma-distributed numbers r and c and a uniform number b, all derived from a hash of term and bin. With its weight there and
t = floor(ln(weight) / r + b), its value is ln(c) - r * (t - b + 1), and the smallest value of the bin is its sample.
Two texts agree in a sample with a probability equal to the generalised Jaccard similarity of what they have in the bin: the sum of the
smaller weights over the sum of the larger ones. Over all bins this comes close to the similarity of the texts, and it spares the
usual separate draw of every term for every sample.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 64
RANGES_PER_PARTITION = 4
_EMPTY = "-" * 8


def _uniform(x: Column) -> Column:
    return (x.bitwiseAND((1 << 31) - 1) + 0.5) / float(1 << 31)


def _dealt(weights: list[str]) -> Column:
    """The bins of a term, each with the part of every weight that falls into it. A NULL term has no bin."""

    def entry(bin_: Column, *parts: Column) -> Column:
        return F.struct(bin_.cast("int").alias("bin"), *(part.cast("long").alias(w) for part, w in zip(parts, weights, strict=True)))

    def place(number: Column) -> Column:
        return F.pmod(F.xxhash64("term", number.cast("int")), F.lit(SAMPLES))

    def count(places: Column) -> Column:
        return F.transform(F.array_distinct(places), lambda at: entry(at, *(F.size(F.filter(F.slice(places, F.lit(1), F.col(w).cast("int")), lambda x: x == at)) for w in weights)))

    most = F.greatest(*weights) if len(weights) > 1 else F.col(weights[0])
    # The places of all occurrences are computed once and then counted.
    several = F.get(F.transform(F.array(F.transform(F.sequence(F.lit(1).cast("long"), most), place)), count), F.lit(0))
    own = [F.col(w) for w in weights]
    return F.when(F.col("term").isNull(), F.array(entry(F.lit(None), *own))).when(most == 1, F.array(entry(place(F.lit(1)), *own))).otherwise(several)


def _samples(terms: DataFrame, keys: list[str], weights: dict[str, str]) -> DataFrame:
    """One array of samples (32-bit hashes, NULL for a bin without terms) for each weight column of terms (keys, term, weights)."""
    first, second, third = (F.xxhash64("term", "bin", F.lit(i)) for i in (1, 2, 3))
    drawn = terms.select(*keys, "term", F.inline(_dealt(list(weights)))).select(
        "*",
        (-F.log(_uniform(first) * _uniform(F.shiftrightunsigned(first, 32)))).alias("r"),
        F.log(-F.log(_uniform(second) * _uniform(F.shiftrightunsigned(second, 32)))).alias("c"),
        _uniform(third).alias("b"),
    )
    least = [F.min(F.when(F.col(w) > 0, F.expr(f"c - r * (floor(ln({w}) / r + b) - b + 1)"))).alias(w) for w in weights]
    bins = drawn.groupBy(*keys, "bin").agg(*least)
    held = F.when(F.col("bin").isNotNull(), F.struct("bin", F.struct(*(F.when(F.col(w).isNotNull(), F.hash(w)).alias(w) for w in weights))))
    held = bins.groupBy(*keys).agg(F.map_from_entries(F.collect_list(held)).alias("bins"))

    def in_order(w: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: F.element_at("bins", i)[w]).alias(weights[w])

    return held.select(*keys, *(in_order(w) for w in weights))


def _shown(samples: str) -> Column:
    """Samples as text, eight characters each."""
    one = lambda x: F.coalesce(F.right(F.lpad(F.lower(F.hex(x)), 16, "0"), F.lit(8)), F.lit(_EMPTY))
    return F.array_join(F.transform(samples, one), "").alias(samples)


def _words(text: str) -> Column:
    return F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " ")


def fingerprints(texts: DataFrame, key: str) -> DataFrame:
    """Fingerprints of texts (key, text): key and fingerprint, eight characters for each of SAMPLES samples.

    Words are separated by white space and compared as written. A bin without terms has the sample `--------`, and a
    text without words has no others. Equal texts have equal fingerprints. Keys must be unique. Each text's words are
    counted within its own partition, so that only whole texts move.
    """
    words = texts.repartition(key).select(key, F.explode_outer(_words("text")).alias("word"))
    terms = words.groupBy(key, F.when(F.col("word") != "", F.xxhash64("word")).alias("term")).agg(F.count("*").alias("weight"))
    return _samples(terms, [key], {"weight": "fingerprint"}).select(key, _shown("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of samples in which two arrays of samples agree, of those that either has: an estimate of the similarity.

    Two texts without words are alike.
    """
    held = F.size(F.filter(F.zip_with(a, b, lambda x, y: x.isNotNull() | y.isNotNull()), lambda x: x))
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x))
    return F.when(held == 0, 1.0).otherwise(same / held)


def _range_of(value: Column, edges: list[int]) -> Column:
    """How many of the sorted edges lie below a value; whole blocks of edges are counted first."""
    if not edges:
        return F.lit(0)
    step = math.isqrt(len(edges))
    below = lambda some: F.size(F.filter(some, lambda e: e < value))
    blocks = below(F.lit(edges[step - 1 :: step]))
    return blocks * step + below(F.slice(F.lit(edges), blocks * step + 1, F.lit(step)))


def in_ranges(texts: DataFrame) -> DataFrame:
    """Places texts (doc_id, text) in ranges of ids with similar numbers of rows: part, guest, doc_id and text.

    Each range also gets the first row of the next range, or the last range that of the first, as its guest. So every text
    stands in one range with the text that follows it. The number of ranges, and so of guests, depends on the number of
    shuffle partitions only.
    """
    n = RANGES_PER_PARTITION * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = texts.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)], max(10_000, 10 * n))).first()[0]
    placed = texts.select(_range_of(F.col("doc_id"), edges or []).alias("part"), F.lit(False).alias("guest"), "doc_id", "text")
    firsts = placed.groupBy("part").agg(F.min("doc_id").alias("first"))
    following = F.coalesce(F.lead("first").over(Window.orderBy("part")), F.min("first").over(Window.partitionBy()))
    guests = texts.join(F.broadcast(firsts.select("part", following.alias("doc_id"))), "doc_id")
    return placed.union(guests.select("part", F.lit(True), "doc_id", "text"))


def compare_edited(documents: DataFrame) -> DataFrame:
    """Compares the fingerprint of each text with those of an edited copy and of the next document.

    Documents (doc_id, text) follow each other in ascending order of doc_id, the first after the last. The edited copy
    has its last half, rounded down to whole characters, replaced by as many characters from the start of the next text,
    or all of it if shorter. A NULL text counts as empty. Ids must be unique; rows without one are left out.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keys = ["part", "guest", "doc_id"]
    order = Window.partitionBy("part").orderBy("guest", "doc_id")
    both = in_ranges(texts).select(*keys, "text", F.length("text").alias("n_chars"), F.lead("text").over(order).alias("after"))
    both = both.withColumn("kept", F.expr("substring(text, 1, cast(n_chars - n_chars div 2 as int))"))
    both = both.withColumn("added", F.expr("coalesce(substring(after, 1, cast(n_chars div 2 as int)), '')"))
    facts = both.select(*keys, F.col("n_chars").cast("long").alias("n_chars"), F.sha2(F.concat("kept", "added"), 256).alias("edited_sha256"))

    # The two versions share their words up to the last white space before the cut; those are counted once.
    behind = F.instr(F.reverse(F.translate("kept", "\t\n\x0b\x0c\r", "     ")), " ")
    shared = F.when(behind == 0, 0).otherwise(F.length("kept") - behind + 1)
    cut = both.withColumn("shared", shared).selectExpr(
        *keys,
        """explode(array(
            struct(1 as own, 1 as edited, substring(text, 1, shared) as part),
            struct(1 as own, 0 as edited, substring(text, shared + 1) as part),
            struct(0 as own, 1 as edited, concat(substring(kept, shared + 1), added) as part))) as p""",
    )
    words = cut.select(*keys, "p.own", "p.edited", F.explode(_words("p.part")).alias("word"))
    terms = words.groupBy(*keys, F.when(F.col("word") != "", F.xxhash64("word")).alias("term")).agg(F.sum("own").alias("own"), F.sum("edited").alias("edited"))
    prints = _samples(terms, keys, {"own": "fingerprint", "edited": "edited_fingerprint"})
    found = facts.join(prints, keys).withColumn("next_fingerprint", F.lead("fingerprint").over(order)).where("not guest")
    return found.select(
        *("doc_id", "n_chars", "edited_sha256"),
        *(_shown(c) for c in ("fingerprint", "edited_fingerprint")),
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
