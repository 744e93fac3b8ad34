"""Quality measures against a plain count, and the rules' verdicts."""

import random
import re

from wellspring.llm.quality_rules import RULES, Rule, judge_quality, measure


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_a_plain_count(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b", "ü", "🙂", " ", "  ", "\n", "\t", "\x0b", "#|", "\xa0", "."]) for _ in range(rng.randrange(160))) for _ in range(150)]
    texts += [None, "", " \n ", "a " * 7, "a " * 8, "a " * 9, "one two three four five six seven eight " * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = measure(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_verdicts(spark, odd_docs, no_docs):
    prose = "The crew walked to the well at noon, and it was dry. They wrote that down, closed the lid and went on to the next village."
    docs = spark.createDataFrame([(1, prose), (2, "Too short."), (3, " | ".join(prose.split())), (4, "keep this line of eight words just so. " * 9)], "doc_id long, text string")
    failed = {r["doc_id"]: (r["kept"], r["failed"]) for r in judge_quality(docs).collect()}
    assert failed == {1: (True, []), 2: (False, ["few words", "stop words"]), 3: (False, ["symbols"]), 4: (False, ["repeated passages"])}
    assert judge_quality(docs, [Rule("long", "n_words", most=20)]).where("kept").count() == 1
    odd = judge_quality(odd_docs)
    assert odd.count() == odd_docs.count() and odd.where("text is null and kept").count() == 0
    assert judge_quality(no_docs).count() == 0 and len({rule.name for rule in RULES}) == len(RULES)
    again = judge_quality(judge_quality(docs))
    assert again.columns == judge_quality(docs).columns


def test_no_shuffle_and_no_python(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "docs"))
    plan = judge_quality(spark.read.parquet(str(tmp_path / "docs"))).select("doc_id", "kept")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
