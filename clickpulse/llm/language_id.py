"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of four-character strings. All models share sorted arrays of
packed strings, so one binary search per character finds its probability in every
language. The language with the lowest cross-entropy per character wins; a text that
even the winner finds much stranger than its training texts is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from clickpulse.llm.repeats import small_batches

ORDER = 4
#: Training texts per language, on average; they are picked by a hash of the row.
SAMPLE_TEXTS = 600
DISCOUNT = 0.75
UNKNOWN = "und"
#: How much stranger than the strangest training text a text may be.
REJECT_FACTOR = 2.0
#: Nats per character by which a text of any length may exceed the entropy of its language.
ALLOWANCE = 0.25
#: Texts that a limit must rest on.
LEAST_TEXTS = 20
#: Entropy of a text with half its characters unknown.
HALF_UNKNOWN = np.log(1 << 16) / 2


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def characters(text: str | None) -> np.ndarray:
    """Lower-case letters as 16-bit codes, with one blank for each run of other characters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return np.where(letter, codes, 32)[keep].astype(np.uint16) if letter.any() else np.zeros(0, np.uint16)


def packed(codes: np.ndarray) -> np.ndarray:
    """Each character with the three before it in one integer; blanks precede the text."""
    padded = np.concatenate([np.full(ORDER - 1, 32, np.uint16), codes]).astype(np.uint64)
    grams = np.zeros(len(codes), np.uint64)
    for i in range(ORDER):
        grams = grams << np.uint64(16) | padded[i:i + len(codes)]
    return grams


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _suffix(grams: np.ndarray, size: int) -> np.ndarray:
    return grams & np.uint64((1 << 16 * size) - 1)


@dataclass
class Models:
    """Per string length: sorted strings with log probabilities, sorted contexts with log back-off weights."""

    languages: list[str]
    grams: dict[int, np.ndarray]
    log_probability: dict[int, np.ndarray]
    contexts: dict[int, np.ndarray]
    log_backoff: dict[int, np.ndarray]
    #: Usual entropy of unseen texts, and the largest excess over it and the allowance times the root of the length.
    expected: np.ndarray | None = None
    excess: np.ndarray | None = None

    def log_scores(self, grams: np.ndarray) -> np.ndarray:
        """Sum of natural log probabilities of the characters, per language."""
        total = np.zeros(len(self.languages))
        for size in range(ORDER, 0, -1):
            at, known = _find(self.grams[size], _suffix(grams, size))
            total += self.log_probability[size][at[known]].sum(0, dtype=np.float64)
            grams = grams[~known]
            if not len(grams):
                return total
            at, seen = _find(self.contexts[size], _suffix(grams, size) >> np.uint64(16))
            total += self.log_backoff[size][at[seen]].sum(0, dtype=np.float64)
        return total - len(grams) * np.log(1 << 16)


def build_models(counts: pd.DataFrame) -> Models:
    """Models from the columns ``lang``, ``gram`` (packed, as signed integer) and ``count``."""
    languages = sorted(counts["lang"].unique())
    models = Models(languages, {}, {}, {}, {})
    by_language = []
    for language in languages:
        own = counts[counts["lang"] == language]
        tables = {ORDER: (own["gram"].to_numpy().astype(np.int64).view(np.uint64), own["count"].to_numpy(np.float64))}
        for size in range(ORDER - 1, 0, -1):  # shorter strings count the characters seen before them
            grams, seen = np.unique(_suffix(np.unique(tables[size + 1][0]), size), return_counts=True)
            tables[size] = grams, seen.astype(np.float64)
        by_language.append(tables)
    for size in range(1, ORDER + 1):
        grams = np.unique(np.concatenate([t[size][0] for t in by_language]))
        contexts = np.unique(grams >> np.uint64(16))
        probability, backoff = np.zeros((len(grams), len(languages))), np.ones((len(contexts), len(languages)))
        for k, tables in enumerate(by_language):
            own, count = tables[size]
            context = np.searchsorted(contexts, own >> np.uint64(16))
            total = np.bincount(context, count, len(contexts))
            kinds = np.bincount(context, minlength=len(contexts))
            backoff[:, k] = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
            probability[np.searchsorted(grams, own), k] = (count - DISCOUNT) / total[context]
        if size == 1:
            shorter = np.full((len(grams), len(languages)), 1 / (1 << 16))
        else:
            shorter = np.exp(models.log_probability[size - 1][np.searchsorted(models.grams[size - 1], _suffix(grams, size - 1))])
        weight = backoff[np.searchsorted(contexts, grams >> np.uint64(16))]
        models.grams[size], models.contexts[size] = grams, contexts
        models.log_probability[size] = np.log(probability + weight * shorter).astype(np.float32)
        models.log_backoff[size] = np.log(backoff).astype(np.float32)
    return models


def fit(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Models | None:
    """Learn from ``text`` and ``lang``; null if no row has both and a letter.

    Reads about ``sample_texts`` whole texts per language, picked by a hash of the text,
    so the models stay small however large the table is. Half as many texts again, which
    the models haven't seen, calibrate the rejection.
    """
    labelled = labelled.select(F.col("lang").alias("lang"), "text").filter("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 1.5 * sample_texts / n))])[F.col("lang")]
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = labelled.withColumn("draw", draw / share).filter("draw < 1")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                frame = part.to_pandas()
                for lang, texts in frame.groupby("lang")["text"]:
                    grams, n = np.unique(np.concatenate([packed(characters(t)) for t in texts]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n.astype(np.int64))],
                        names=["lang", "gram", "count"])

    counts = (sample.filter("draw < 2 / 3d").select("lang", "text").mapInArrow(count, "lang string, gram long, count long")
              .groupBy("lang", "gram").agg(F.sum("count").alias("count")).toPandas())
    if not len(counts):
        return None
    models = build_models(counts)
    unseen = sample.filter("draw >= 2 / 3d").select("lang", _entropies(models)("text").alias("e")).select("lang", "e.*").toPandas()
    models.expected, models.excess = rejection_limits(models.languages, unseen[unseen["lang"] == unseen["best"]])
    return models


def rejection_limits(languages: list[str], unseen: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """``expected`` and ``excess`` of each language, from unseen texts that were recognised.

    A language with too few of them takes the limit of all languages' texts together, but
    isn't expected to fit better than its own few do. If all together are too few, only texts
    with about half their characters unknown are too strange.
    """
    def limit(texts: pd.DataFrame) -> tuple[float, float]:
        usual = texts["entropy"].median()
        return usual, REJECT_FACTOR * ((texts["entropy"] - usual) * np.sqrt(texts["size"])).quantile(0.99)

    pooled = limit(unseen) if len(unseen) >= LEAST_TEXTS else (HALF_UNKNOWN, 0.0)
    limits = []
    for language in languages:
        own = unseen[unseen["lang"] == language]
        if len(own) >= LEAST_TEXTS:
            limits.append(limit(own))
        else:
            limits.append((max([pooled[0], *own["entropy"]]), pooled[1]))
    expected, excess = np.array(limits).T
    return expected, excess


def _entropies(models: Models):
    @pandas_udf("best string, entropy double, size double")
    def entropies(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            codes = characters(text)
            scores = -models.log_scores(packed(codes)) / max(1, len(codes))
            rows.append((models.languages[int(scores.argmin())] if len(codes) else None, float(scores.min()), float(len(codes))))
        return pd.DataFrame(rows, columns=["best", "entropy", "size"])

    return entropies


_PREDICTION = StructType([StructField("lang", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())])


def predicted(models: Models | None, text: str = "text") -> Column:
    """Struct of ``lang``, ``score`` (the language's posterior) and ``rejected`` for a text column.

    A null text or one without letters is ``und``, with score 0, and rejected; so is every
    text if there are no models.
    """
    @pandas_udf(_PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            codes = characters(text)
            if models is None or not len(codes):
                rows.append((UNKNOWN, 0.0, True))
                continue
            logs = models.log_scores(packed(codes))
            best = int(logs.argmax())
            surplus = (-logs[best] / len(codes) - models.expected[best] - ALLOWANCE) * np.sqrt(len(codes))
            rows.append((models.languages[best], float(1 / np.exp(logs - logs[best]).sum()), bool(surplus > models.excess[best])))
        return pd.DataFrame(rows, columns=["lang", "score", "rejected"])

    return predict(F.col(text))


def in_training(folds: int, held_out: int) -> Column:
    """Whether a row's fold, a checksum of its id, isn't the held-out one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds != held_out, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language of each document, by models of two thirds of the labelled documents.

    Rows without an id take no part in training and count as not held out.
    """
    train = in_training(3, 1)
    prediction = predicted(fit(docs.filter(train)))
    return (docs.select("doc_id", prediction.alias("p"))
            .select("doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"),
                    F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected"))


def identified_documents(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, in their own columns; ``lang`` is the label to learn from."""
    prediction = predicted(fit(docs))
    return (docs.select(F.struct("*").alias("row"), prediction.alias("prediction"))
            .filter("not prediction.rejected").select("row.*"))
