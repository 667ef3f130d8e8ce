"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.llm import texts
from gamepulse.llm.corpus import read

BUCKETS = 1 << 16
ORDERS = 3
UNDETERMINED = "und"


class Model(NamedTuple):
    languages: list[str]
    log_priors: np.ndarray
    log_shares: np.ndarray  # language x bucket


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams that end in a letter, and the rows they belong to.

    Letters are lower-cased and every run of other characters reads as one space.
    """
    rows = [(text or "").lower() for text in column.to_pylist()]
    # a leading space parts the rows
    codes = np.frombuffer("".join(" " + text for text in rows).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(text) + 1 for text in rows])
    letter = _letters()[codes]
    keep = letter.copy()
    keep[:1] = True
    keep[1:] |= letter[:-1]
    codes, row, letter = np.where(letter, codes, 0)[keep].astype(np.uint64), row[keep], letter[keep]
    ends = np.flatnonzero(letter)
    hashes, found = np.zeros(len(ends), np.uint64), []
    for order in range(ORDERS):
        at = np.maximum(ends - order, 0)
        own = np.where(row[at] == row[ends], codes[at], np.uint64(0))  # before a text there are only spaces
        hashes = (hashes + own + np.uint64(order + 1)) * np.uint64(0x9E3779B97F4A7C15)
        found.append((hashes >> np.uint64(48)).astype(np.int64) % BUCKETS)
    return np.stack(found) if len(ends) else np.zeros((ORDERS, 0), np.int64), row[ends]


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fit a model to all labelled texts; rows with a null text or language teach nothing."""
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sizes = dict(labelled.groupBy("lang").count().toPandas().sort_values("lang").itertuples(index=False))
    languages = list(sizes)
    if not languages:
        return Model([], np.zeros(0), np.zeros((0, BUCKETS)))
    number = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(number) * BUCKETS, np.int64)
        for batch in texts.pieces(batches, "text"):
            buckets, row = _grams(batch["text"])
            own = np.array([number[lang] for lang in batch["lang"].to_pylist()])[row] * BUCKETS
            for found in buckets:
                counts += np.bincount(own + found, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["cell", "n"])

    cells = labelled.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(len(languages) * BUCKETS, 0.5)
    counts[cells["cell"]] += cells["n"]
    counts = counts.reshape(len(languages), BUCKETS)
    total = sum(sizes.values())
    return Model(languages, np.log([n / total for n in sizes.values()]), np.log(counts / counts.sum(1, keepdims=True)))


def predict(docs: DataFrame, model: Model, text_col: str = "text", with_fit: bool = False) -> DataFrame:
    """Add ``lang_pred``, the likeliest language, and ``score``, its probability under the model.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the
    model knows no language. Equal scores go to the language first in order. ``with_fit`` also adds
    ``fit``, the mean log-probability of the text's n-grams in that language: the score only weighs
    the known languages against each other. Columns with the added names are replaced, all others kept.
    """
    names_added = ["lang_pred", "score", "fit"][: 3 if with_fit else 2]
    docs = docs.drop(*names_added)
    columns = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, priors, shares = shared.value
        names = np.array([*languages, UNDETERMINED], object)
        for batch in texts.pieces(batches, text_col):
            buckets, row = _grams(batch[text_col])
            n = batch.num_rows
            known = np.bincount(row, minlength=n) > 0 if languages else np.zeros(n, bool)
            total = np.stack([sum((np.bincount(row, own[found], n) for found in buckets), np.full(n, prior))
                              for prior, own in zip(priors, shares)], 1) if languages else np.zeros((n, 1))
            odds = np.exp(total - total.max(1, keepdims=True))
            best = np.where(known, total.argmax(1), len(languages))
            score = np.where(known, odds.max(1) / odds.sum(1), 0.0)
            found = [pa.array(names[best], pa.string()), pa.array(score)]
            if with_fit:
                prior = priors[total.argmax(1)] if languages else 0.0
                found.append(pa.array((total.max(1) - prior) / (ORDERS * np.maximum(np.bincount(row, minlength=n), 1))))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*columns, *names_added])

    added = [T.StructField(name, T.StringType() if name == "lang_pred" else T.DoubleType()) for name in names_added]
    return docs.mapInArrow(label, T.StructType([*docs.schema, *added]))


def low_fits(found: DataFrame, quantile: float, lang_col: str = "lang") -> dict[str, float]:
    """Per language, the ``fit`` that only a ``quantile`` of all its rightly predicted labelled texts stay below.

    ``found`` is what ``predict`` returns with ``with_fit``.
    """
    right = found.where(F.col(lang_col) == F.col("lang_pred"))
    return {r.lang_pred: r.low for r in right.groupBy("lang_pred").agg(F.percentile_approx("fit", quantile).alias("low")).collect()}


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by their id, that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = read(spark, root, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = learn(docs.where(~F.col("held_out")))
    return predict(docs.select("doc_id", "held_out", "text"), model).drop("text")
