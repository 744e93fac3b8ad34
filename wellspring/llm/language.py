"""Language identification in two steps: the family first, then the language within it.

Texts are described by how often each three-byte sequence occurs in them.
Linear support vector machines, one for each pair of classes, first choose
between language families and then between the languages of the chosen one,
so closely related languages are told apart by machines that learned only
their differences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.tables import released, saved, text_groups

#: Language codes by family; a code not listed is a family of its own.
FAMILIES = {
    "Germanic": "af da de en is lb nl no sv yi",
    "Romance": "ca es fr gl it oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Indo-Aryan": "bn gu hi mr ne pa si ur",
    "Turkic": "az kk ky tr tt ug uz",
    "Uralic": "et fi hu",
    "Semitic": "am ar he mt",
}
UNKNOWN = "und"
FEATURES = 4096
#: About how many documents of each language the machines learn from, chosen by a hash of their ids.
SAMPLE = 600
#: Texts scored lower are in none of the learned languages. Held-out documents, single words among them, score 0.41 and more; code, digits and other scripts up to 0.35.
LEAST_SCORE = 0.38


@dataclass
class Separator:
    """A linear machine that is positive for `left` and negative for `right`."""

    left: str
    right: str
    weights: np.ndarray
    offset: float


@dataclass
class LanguageModel:
    families: dict[str, list[str]]
    machines: dict[str, list[Separator]]

    def predict(self, features: np.ndarray) -> tuple[str, float]:
        """(language, confidence from 0 to 1)."""
        family, sure = self._choose("", list(self.families), features)
        language, surer = self._choose(family, self.families[family], features)
        return language, sure * surer

    def _choose(self, level: str, names: list[str], features: np.ndarray) -> tuple[str, float]:
        won = {name: [0, 0.0] for name in names}
        for m in self.machines[level]:
            margin = float(m.weights @ features) + m.offset
            won[m.left if margin > 0 else m.right][0] += 1
            won[m.left][1] += margin
            won[m.right][1] -= margin
        best = max(names, key=lambda name: won[name])
        others = len(names) - 1
        return best, float(1 / (1 + np.exp(-2 * won[best][1] / others))) if others else 1.0


def text_features(text: str) -> np.ndarray | None:
    """Square roots of the shares of hashed three-byte sequences, or None for a text without a letter."""
    if not regex.search(r"\p{L}", text):
        return None
    data = np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8).astype(np.uint32)
    codes = (data[:-2] * 65599 + data[1:-1] * 257 + data[2:]) * np.uint32(2654435761) >> np.uint32(20)
    return np.sqrt(np.bincount(codes, minlength=FEATURES) / len(codes)).astype(np.float32)


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """A model of the languages in column lang, from about `sample` documents of each; None without labelled text.

    Rows with a null lang or a text without letters teach nothing.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))))[F.col("lang")]
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text) for _, texts in text_groups(batch) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.list_(pa.float32()))], ["lang", "features"])

    described = saved(chosen.select("lang", "text").mapInArrow(released(describe), "lang string, features array<float>").where("features is not null"), "language-sample")
    known = sorted(r["lang"] for r in described.select("lang").distinct().collect())
    if not known:
        return None
    families: dict[str, list[str]] = {}
    for language in known:
        families.setdefault(family_of(language), []).append(language)
    points = described.select("lang", array_to_vector("features").alias("features")).coalesce(2).cache()
    machines = {"": _separate(points, families)}
    machines |= {family: _separate(points, {x: [x] for x in languages}) for family, languages in families.items()}
    points.unpersist()
    return LanguageModel(families, machines)


def _separate(points: DataFrame, classes: dict[str, list[str]]) -> list[Separator]:
    found = []
    for left, right in combinations(classes, 2):
        pair = points.where(F.col("lang").isin(classes[left] + classes[right]))
        pair = pair.withColumn("label", F.col("lang").isin(classes[left]).cast("double"))
        machine = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(pair)
        found.append(Separator(left, right, machine.coefficients.toArray().astype(np.float32), machine.intercept))
    return found


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """`docs` with lang_pred and score (0 to 1) added, or replaced where such columns exist.

    A null text, a text without a letter and every text under a model of
    nothing (None) are `und` with score 0. Only the text is looked at.
    """
    rest = docs.drop("lang_pred", "score")
    schema = rest.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = (text_features(text) for _, texts in text_groups(batch) for text in texts)
            found = [(UNKNOWN, 0.0) if f is None or model is None else model.predict(f) for f in features]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score"])

    return rest.mapInArrow(released(predict), schema)


def keep_identified(docs: DataFrame, sample: int = SAMPLE, least: float = LEAST_SCORE) -> DataFrame:
    """The documents whose language can be told by a model learned from those with a lang; columns as before.

    Texts without a letter go, and those that the model scores below `least`.
    Where no document has a lang there is no model, and all texts with a letter stay.
    """
    model = learn_languages(docs, sample)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_languages(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select(docs.columns)
