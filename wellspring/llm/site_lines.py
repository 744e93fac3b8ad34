"""Removing boilerplate lines: those that many pages of one site have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.llm.tables import saved

#: Share of a site's pages from which a line is boilerplate. Ordinary lines hardly recur, so even a large site's rarer notices stand out.
RATIO = 0.0025
#: On sites too small for the ratio to mean anything, a line needs this many pages.
MIN_PAGES = 5
#: Pages are compared by their runs of this many words, of which the ones with the lowest hashes are taken.
RUN, SAMPLE = 3, 32


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _mark(line: Column) -> Column:
    """A line's hash without surrounding white space; null for a blank line."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def _sample(text: Column) -> Column:
    """The SAMPLE lowest hashes of the text's runs of RUN words, which the text's end may cut short."""
    words = F.transform(F.split(text, r"\s+"), lambda w: F.xxhash64(w))
    runs = lambda words: F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, RUN))))
    return F.array_distinct(F.slice(F.sort_array(F.transform(F.array(words), runs)[0]), 1, SAMPLE))


def _weighed(pages: DataFrame) -> DataFrame:
    """`pages` (source, page, marks, sample) with a weight: 1 for a page of its own, 1/n for each of n near copies.

    A page has n near copies, itself included, if two in three of its sampled
    runs stand on n pages of the site or more.
    """
    runs = pages.select("source", "page", F.explode("sample").alias("run"))
    shared = runs.groupBy("source", "run").agg(F.count("*").alias("n")).where("n > 1")
    found = runs.join(shared, ["source", "run"], "left").groupBy("source", "page").agg(F.sort_array(F.collect_list(F.coalesce("n", F.lit(1)))).alias("n"))
    copies = F.col("n")[F.floor(F.size("n") / 3).cast("int")]
    return pages.drop("sample").join(found.select("source", "page", (1 / copies).alias("weight")), ["source", "page"])


def boilerplate_lines(docs: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """(source, marks): per site, the hashes of lines on more than `ratio` of its pages and on `min_pages` at least.

    Pages with the same text count once, and near copies together weigh as one
    page, so a copied document is no boilerplate, edited or not. A site has at most 1/ratio such lines for each line of an
    average page, which bounds its array.
    """
    marks = F.array_distinct(F.filter(F.transform(_lines(F.col("text")), _mark), lambda m: m.isNotNull()))
    pages = docs.where("source is not null and text is not null").select("source", F.xxhash64("text").alias("page"), marks.alias("marks"), _sample(F.col("text")).alias("sample"))
    pages = saved(_weighed(saved(pages.dropDuplicates(["source", "page"]), "site-pages")), "weighed-pages")
    # Rounded, so that the order of adding can't decide.
    weight = F.round(F.sum("weight"), 6)
    totals = pages.groupBy("source").agg(weight.alias("pages"))
    counts = pages.select("source", "weight", F.explode("marks").alias("mark")).groupBy("source", "mark").agg(weight.alias("n"))
    common = counts.where(F.col("n") >= min_pages).join(totals, "source").where(F.col("n") > ratio * F.col("pages"))
    return saved(common.groupBy("source").agg(F.collect_list("mark").alias("marks")), "boilerplate")


def drop_boilerplate(docs: DataFrame, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """`docs` with boilerplate lines cut from text, and n_lines and n_dropped added (or replaced).

    Lines count as equal without surrounding white space; blank lines stay.
    Documents without a source belong to no site and keep all their lines; a
    null text stays null, with no lines. A text made of boilerplate alone
    becomes empty. Each row gives one row, repeated rows included, and other
    columns are kept.
    """
    common = boilerplate_lines(docs, ratio, min_pages)
    rest = docs.drop("n_lines", "n_dropped")
    # The document stays in a column of its own, so none of its names can clash.
    joined = rest.select(F.struct("*").alias("doc")).join(common, F.col("doc.source") == F.col("source"), "left")
    lines = _lines(F.col("doc.text"))
    stays = lambda line: ~F.coalesce(F.array_contains("marks", _mark(line)), F.lit(False))
    kept = joined.withColumn("kept", F.when(F.col("marks").isNotNull(), F.filter(lines, stays)).otherwise(lines))
    n_lines, n_kept = (F.when(F.col("doc.text").isNull(), 0).otherwise(F.size(x)) for x in (lines, F.col("kept")))
    text = F.when(n_kept < n_lines, F.array_join("kept", "\n")).otherwise(F.col("doc.text"))
    columns = [(text if c == "text" else F.col("doc")[c]).alias(c) for c in rest.columns]
    return kept.select(*columns, n_lines.alias("n_lines"), (n_lines - n_kept).alias("n_dropped"))


def without_boilerplate(docs: DataFrame, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """The documents with boilerplate lines cut and the columns as before; n_chars, where present, follows the text.

    Documents left without any text by the cut go.
    """
    cut = drop_boilerplate(docs, ratio, min_pages).where("not (n_dropped > 0 and trim(text) = '')")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)
