"""Language identification by multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log probabilities (hash bucket by language). It is fitted on a bounded
sample of labelled documents, broadcast, and applied to whole texts in batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm.workspace import read_corpus

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)

#: About this many labelled documents of each language are used to fit the model.
FIT_DOCUMENTS = 5_000

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_PIECE = 1 << 20  # characters scored at once, so that a very long text needs no more memory
_BATCH = 1 << 16  # n-grams multiplied at once, so that their weights stay in the processor's cache


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, i]``: log probability of the bucket in ``languages[i]``; ``priors`` likewise."""

    languages: tuple[str, ...]
    priors: np.ndarray
    weights: np.ndarray


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all character n-grams of the lower-cased text, piece by piece."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    for order in ORDERS:
        for begin in range(0, max(len(chars) - order + 1, 0), _PIECE):
            part = chars[begin : begin + _PIECE + order - 1]
            n = len(part) - order + 1
            code = np.full(n, order, np.uint64)
            for i in range(order):
                code = (code ^ part[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
            yield (code >> np.uint64(48)).astype(np.intp) & (BUCKETS - 1)


def _counts(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for frame in frames:
        for text, lang in zip(frame["text"], frame["lang"]):
            total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for buckets in gram_buckets(text):
                total += np.bincount(buckets, minlength=BUCKETS)
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})


def fit_languages(labelled: DataFrame, most: int = FIT_DOCUMENTS) -> LanguageModel:
    """Fit on (doc_id, text, lang), with about ``most`` documents of each language chosen by id hash.

    Rows with a null text or language are left out. Without any row the model knows no language.
    """
    usable = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    per_language = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not per_language:
        return LanguageModel((), np.zeros(0), np.zeros((BUCKETS, 0), np.float32))
    languages = tuple(sorted(per_language))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, most / per_language[k])])
    counts = (
        usable.where(draw < share[F.col("lang")]).mapInPandas(_counts, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    matrix = np.ones((BUCKETS, len(languages)))  # add-one smoothing
    matrix[counts["bucket"], counts["lang"].map(languages.index)] += counts["n"]
    totals = np.array([per_language[k] for k in languages], float)
    return LanguageModel(languages, np.log(totals / totals.sum()), np.log(matrix / matrix.sum(axis=0)).astype(np.float32))


def predict(texts: Iterable[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The most probable language of each text and its probability.

    The n-grams of many texts form the rows of one sparse matrix, which is multiplied by the weights.
    """
    texts = list(texts)
    known = np.array([t is not None and bool(model.languages) and bool(_LETTER.search(t)) for t in texts], bool)
    logs = np.tile(model.priors, (len(texts), 1))
    rows, grams = [], []

    def multiply() -> None:
        begins = np.cumsum([0] + [len(g) for g in grams[:-1]])
        np.add.at(logs, rows, np.add.reduceat(model.weights[np.concatenate(grams)], begins, axis=0, dtype=np.float64))
        rows.clear()
        grams.clear()

    waiting = 0
    for i in np.flatnonzero(known):
        for buckets in gram_buckets(texts[i]):
            rows.append(i)
            grams.append(buckets)
            waiting += len(buckets)
            if waiting >= _BATCH:
                multiply()
                waiting = 0
    if rows:
        multiply()
    languages, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    if known.any():
        odds = np.exp(logs[known] - logs[known].max(axis=1, keepdims=True))
        languages[known] = np.array(model.languages, object)[odds.argmax(axis=1)]
        scores[known] = odds.max(axis=1) / odds.sum(axis=1)
    return languages, scores


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each document's whole text: (doc_id, lang_pred, score), one row per input row.

    ``und`` with score 0 for texts that are null or hold no letter, and if the model is empty.
    Ties go to the language that sorts first. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            languages, scores = predict(frame["text"], shared.value)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": languages, "score": scores})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {id_type}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from fitting: one in five by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5, F.lit(0)) == 0


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, by a model fitted on the documents not held out."""
    docs = read_corpus(spark, tables)
    predicted = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
