"""Quality rules for documents: a table of thresholds compiled into one Spark projection.

Each rule bounds one measure of a text, or its ratio to another: length,
symbols, common words, lines. All measures and rules are built-in
expressions, so documents are judged where they are read, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, the only characters that separate words here.
SPACES = " \t\n\x0b\f\r"
#: Characters of markup, tables and shell text that are rare in prose.
SYMBOLS = "#*$%&|<>"
#: Marks that end a finished line.
CLOSING = ".!?:;\"')]»”…。\r"
#: A passage, a power of two, repeats when so many words in a row recur.
PASSAGE = 8
#: The commonest short words of the languages that a corpus is expected to hold.
STOP_WORDS = (
    "the of and to in is that it for was on with as be by at this have are not "  # English
    "de la le les et des en un une du est que qui dans pour pas sur au "  # French
    "el los las y del se por con no una su para es al lo como "  # Spanish
    "der die und das den von zu mit ist des dem sich auf für nicht ein eine auch"  # German
)


@dataclass(frozen=True)
class Rule:
    """Bounds on a measure, or on `part` for every hundred of `whole`; a text outside them fails.

    With `whole`, a text that has none of it passes.
    """

    name: str
    part: str
    whole: str | None = None
    least: int | None = None
    most: int | None = None

    def fails(self) -> Column:
        value, scale = (F.col(self.part), F.lit(1)) if self.whole is None else (100 * F.col(self.part), F.col(self.whole))
        low = F.lit(False) if self.least is None else value < self.least * scale
        return low if self.most is None else low | (value > self.most * scale)


#: Too short, or mostly one passage over and over.
BASE_RULES = [Rule("few words", "n_words", least=20), Rule("repeated passages", "n_repeat_words", "n_words", most=30)]
RULES = [
    *BASE_RULES,
    Rule("word length", "word_chars", "n_words", least=200, most=1500),
    Rule("symbols", "n_symbols", "n_words", most=15),
    Rule("exclamations", "n_exclamations", "n_words", most=30),
    Rule("stop words", "n_stop_words", "n_words", least=1),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=40),
    Rule("unfinished lines", "n_open_lines", "n_lines", most=60),
]


def _count_of(text: Column, characters: str) -> Column:
    """How many of these one-byte characters the text has."""
    rest = reduce(lambda rest, c: F.replace(rest, F.lit(c), F.lit("")), characters, text)
    return (F.octet_length(text) - F.octet_length(rest)).cast("long")


def _runs(docs: DataFrame) -> DataFrame:
    """With runs: a hash of the PASSAGE words from each word on, put together from pairs of ever longer runs.

    Runs cut off by the end of the text have lengths of their own, so they equal no other.
    """
    docs = docs.withColumn("runs", F.transform("words", lambda w: F.xxhash64(w)))
    width = 1
    while width < PASSAGE:
        docs = docs.withColumn("runs", F.transform("runs", lambda run, i: F.xxhash64(run, F.get("runs", i + width))))
        width *= 2
    return docs


def _covered(runs: Column) -> Column:
    """How many words the repeated runs cover; runs may overlap."""
    ranked = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

    def places(ranked: Column) -> Column:
        same = lambda x, i: F.coalesce(x["run"] == F.get(ranked, i)["run"], F.lit(False))
        return F.array_sort(F.transform(F.filter(ranked, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    def total(at: Column) -> Column:
        widths = F.transform(at, lambda place, i: F.least(F.lit(PASSAGE), F.coalesce(F.get(at, i + 1) - place, F.lit(PASSAGE))))
        return F.aggregate(widths, F.lit(0).cast("long"), lambda a, b: a + b)

    # Each step reads the one before several times; a one-element array keeps it from being computed again.
    kept = F.transform(F.array(ranked), places)
    return F.transform(kept, total)[0]


def measure(docs: DataFrame, stop_words: str = STOP_WORDS) -> DataFrame:
    """`docs` with the measures of each text, all of them whole numbers.

    n_words; word_chars (code points in words); n_symbols; n_exclamations;
    n_stop_words; n_repeat_words (words in eight-word passages found twice or
    more); n_lines (lines with a word); n_dup_lines (those equal to an earlier
    one); n_open_lines (those without a closing mark). A null text has none of
    anything. Columns of these names are replaced; others stay.
    """
    text = F.coalesce("text", F.lit(""))
    names = ["n_words", "word_chars", "n_symbols", "n_exclamations", "n_stop_words", "n_repeat_words", "n_lines", "n_dup_lines", "n_open_lines"]
    # Under numbers, the columns of `docs` can't clash with those needed here.
    kept = {f"_{i}": c for i, c in enumerate(docs.columns) if c not in names}
    split = docs.select(
        *[F.col(f"`{c}`").alias(number) for number, c in kept.items()],
        text.alias("text"),
        F.array_remove(F.split(text, f"[{SPACES}]+"), "").alias("words"),
        F.filter(F.split(text, "\n", -1), lambda line: F.ltrim(line, F.lit(SPACES)) != "").alias("lines"),
    )
    common = stop_words.split()
    return _runs(split).select(
        *[F.col(number).alias(c) for number, c in kept.items()],
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        _count_of(F.col("text"), "!").alias("n_exclamations"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(common))).cast("long").alias("n_stop_words"),
        F.when(F.size(F.array_distinct("runs")) == F.size("runs"), F.lit(0).cast("long")).otherwise(_covered(F.col("runs"))).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("lines", lambda line: ~F.substring(F.rtrim(line), -1, 1).isin(list(CLOSING)))).cast("long").alias("n_open_lines"),
    )


def judge_quality(docs: DataFrame, rules: list[Rule] = RULES, stop_words: str = STOP_WORDS) -> DataFrame:
    """`docs` with their measures (see `measure`), failed (names of the rules each text fails) and kept.

    A text is kept if it fails no rule. Every row gets its verdict, repeated
    rows included; null and blank texts fail for having too few words.
    """
    measured = measure(docs, stop_words).drop("failed", "kept")
    failed = F.filter(F.array(*[F.when(rule.fails(), F.lit(rule.name)) for rule in rules]), lambda name: name.isNotNull())
    return measured.withColumn("failed", failed).withColumn("kept", F.size("failed") == 0)
