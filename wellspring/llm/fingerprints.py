"""Document fingerprints that survive edits: hashes of randomly chosen parts of a lexicon.

The lexicon holds terms that are neither too common nor too rare. It is cut
at random into cells, and a document's terms in one cell, sorted, give one
hash. An edit changes the hashes of the cells it touches and leaves the
others, so the share of equal hashes tells how alike two documents are.
Documents with many distinct terms use finer cells, so that a cell holds about
one of their terms; each fingerprint covers two neighbouring finenesses, so
documents with similar numbers of terms always have one in common.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.llm.tables import saved
from wellspring.operators.joins import shuffle_partitions

#: Terms count as usual from this inverse document frequency (natural logarithm) up to that.
BAND = (1.5, 8.0)
#: Documents with fewer usual terms are filled up to this many with their other terms of the lowest hashes.
FEWEST = 8
#: Hashes per fineness; a document's terms in further cells don't count.
CELLS = 32


class Lexicon(NamedTuple):
    """The usual terms: rows of equal width, each the upper halves of the hashes that fall to it."""

    table: bytes
    rows: int


def _terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words."""
    words = F.split(F.lower(text), r"[\x20\x09-\x0D]+")
    return F.array_remove(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))


def pack_lexicon(terms: list[int]) -> Lexicon:
    rows = [b""] * max(1, len(terms) // 4)
    for term in terms:
        rows[term % len(rows)] += (term >> 32 & 0xFFFFFFFF).to_bytes(4, "big")
    width = max(4, max(map(len, rows)))
    return Lexicon(b"".join(row.ljust(width, b"\0") for row in rows), len(rows))


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """The terms within BAND that two documents or more have, counted over all rows of column text.

    A usual term stands in one document of exp(BAND[1]) at least, so there are
    at most that many times the distinct terms of an average document, however
    many documents there are. That bounds what the driver collects.
    """
    counts = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    total = texts.count()
    few, many = (total / math.exp(idf) for idf in reversed(BAND))
    return pack_lexicon([row["term"] for row in counts.where(F.col("n").between(max(few, 2), many)).select("term").collect()])


def _let(value: Column, body) -> Column:
    """`body(value)` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _is_usual(term: Column, lexicon: Lexicon) -> Column:
    width = len(lexicon.table) // lexicon.rows
    start = (F.pmod(term, F.lit(lexicon.rows)) * width + 1).cast("int")
    upper = F.unhex(F.lpad(F.hex(F.shiftrightunsigned(term, 32)), 8, "0"))
    return F.contains(F.substring(F.lit(lexicon.table), start, F.lit(width)), upper)


def fingerprint_parts(text: Column, lexicon: Lexicon) -> Column:
    """Struct of level and hashes: CELLS cells of 2**level, then CELLS of 2**(level + 1); null where a cell is empty."""
    both = _let(_terms(text), lambda terms: F.struct(terms.alias("terms"), F.filter(terms, lambda t: _is_usual(t, lexicon)).alias("usual")))
    # One usual term more or less changes one term of the choice.
    others = lambda b: F.slice(F.array_sort(F.array_except(b["terms"], b["usual"])), F.lit(1), FEWEST - F.size(b["usual"]))
    chosen = _let(both, lambda b: F.when(F.size(b["usual"]) < FEWEST, F.concat(b["usual"], others(b))).otherwise(b["usual"]))

    def hashes(terms: Column, level: Column) -> Column:
        # A cell is named by the upper half of a term's hash.
        cell = lambda h: F.pmod(F.shiftrightunsigned(h, 32), F.pow(F.lit(2), level).cast("long"))
        near = F.filter(terms, lambda h: cell(h) < CELLS)
        own = lambda near: F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda i: F.array_sort(F.filter(near, lambda h: cell(h) == i)))
        return F.transform(_let(near, own), lambda terms: F.when(F.size(terms) > 0, F.lower(F.lpad(F.hex(F.pmod(F.xxhash64(terms), F.lit(1 << 24))), 6, "0"))))

    # Between one and two cells for each term, however long the text is.
    level = lambda terms: F.ceil(F.log2(F.greatest(F.size(terms), F.lit(CELLS)))).cast("int")
    sized = _let(chosen, lambda terms: F.struct(terms.alias("terms"), level(terms).alias("level")))
    return _let(sized, lambda s: F.struct(s["level"].alias("level"), hashes(s["terms"], s["level"]).alias("coarse"), hashes(s["terms"], s["level"] + 1).alias("fine")))


def as_text(parts: Column) -> Column:
    """The fingerprint as a string: its level, then the hashes, - for an empty cell."""
    return F.concat_ws(",", parts["level"].cast("string"), F.transform(F.concat(parts["coarse"], parts["fine"]), lambda h: F.coalesce(h, F.lit("-"))))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the cells in which either document has a term; 1 for two documents without terms."""

    def equal(x: Column, y: Column) -> Column:
        pairs = F.filter(F.zip_with(x, y, lambda p, q: F.when(p.isNotNull() | q.isNotNull(), F.coalesce(p == q, F.lit(False)))), lambda e: e.isNotNull())
        return _let(pairs, lambda p: F.when(F.size(p) == 0, F.lit(1.0)).otherwise(F.size(F.filter(p, lambda e: e)) / F.size(p)))

    same = F.when(a["level"] == b["level"], equal(F.concat(a["coarse"], a["fine"]), F.concat(b["coarse"], b["fine"])))
    return same.when(a["level"] == b["level"] + 1, equal(a["coarse"], b["fine"])).when(b["level"] == a["level"] + 1, equal(a["fine"], b["coarse"])).otherwise(0.0)


def _id_ranges(docs: DataFrame) -> Column:
    """Which of many ranges with about equal numbers of documents a doc_id lies in; null without an id."""
    parts = 16 * shuffle_partitions(docs)
    shares = ", ".join(f"{i / parts}D" for i in range(1, parts))
    bounds = sorted(set(docs.agg(F.expr(f"percentile_approx(doc_id, array({shares}))")).first()[0] or [0]))
    # Every step-th bound leads to the few among which the range ends.
    step = math.isqrt(len(bounds)) + 1
    as_array = lambda ids: F.expr(f"array({', '.join(f'{i}L' for i in ids)})")
    reached = lambda ids: F.size(F.filter(ids, lambda bound: bound <= F.col("doc_id")))
    skipped = F.greatest(reached(as_array(bounds[::step])) - 1, F.lit(0)) * step
    found = skipped + reached(F.slice(as_array(bounds), skipped + 1, F.lit(step)))
    return F.when(F.col("doc_id").isNotNull(), found.cast("long"))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """`docs` with column next: a struct of the next document's `columns`, by descending doc_id; after the last comes the first.

    Documents are ordered within ranges of ids. The first document of each
    range is also sent to the range before it, to follow its last one. Rows
    that share an id follow each other in the order of a hash of all their
    columns. Rows without an id follow each other in groups of their own; the
    last of a group has no next document (null).
    """
    nameless = -1 - F.pmod(F.xxhash64(*columns), F.lit(1000))
    ranged = docs.withColumn("_range", F.coalesce(_id_ranges(docs), nameless))
    tops = ranged.where("doc_id is not null").groupBy("_range").agg(F.max("doc_id").alias("_top"))
    # One row per range.
    above = F.coalesce(F.lead("_range").over(Window.orderBy("_range")), F.min("_range").over(Window.partitionBy()))
    tops = saved(tops.select("_top", above.alias("_above")), "id-ranges")
    places = F.when(F.col("_above").isNull(), F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("copy")))).otherwise(
        F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("copy")), F.struct(F.col("_above").alias("range"), F.lit(True).alias("copy")))
    )
    placed = ranged.join(tops, F.col("doc_id") == F.col("_top"), "left").withColumn("_place", F.explode(places))
    order = Window.partitionBy("_place.range").orderBy("_place.copy", F.col("doc_id").desc(), F.xxhash64(*docs.columns))
    following = placed.withColumn("next", F.lead(F.struct(*columns)).over(order))
    return following.where("not _place.copy").select(*docs.columns, "next")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How each document's fingerprint bears an edit, and how it differs from the next document's.

    The edited text has its last third (rounded down) replaced by the start of
    the next document, by descending doc_id. Columns: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    A null text counts as empty. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = learn_lexicon(texts)
    known = with_next(texts.withColumn("parts", fingerprint_parts(F.col("text"), lexicon)), ["text", "parts"])
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.coalesce(F.substring("next.text", F.lit(1), cut), F.lit("")))
    known = known.select("*", edited.alias("edited")).withColumn("edited_parts", fingerprint_parts(F.col("edited"), lexicon))
    return known.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("parts")).alias("fingerprint"),
        as_text(F.col("edited_parts")).alias("edited_fingerprint"),
        likeness(F.col("parts"), F.col("edited_parts")).alias("near_edited"),
        F.coalesce(likeness(F.col("parts"), F.col("next.parts")), F.lit(0.0)).alias("near_next"),
    )
