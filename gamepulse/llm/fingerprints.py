"""Document fingerprints: a homomorphic hash of the multiset of paragraphs.

Every paragraph is hashed to a wide vector of 32-bit numbers, and a document's fingerprint is the
sum of these modulo 2**32. So the order of paragraphs doesn't matter, and paragraphs are inserted
or deleted by adding or subtracting their fingerprint. The first ``EXACT`` lanes are uniformly
random and tell documents apart. The others count a paragraph's word triples with random signs,
which makes the angle between two fingerprints an estimate of how much the documents share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import texts
from gamepulse.llm.corpus import range_bounds, range_number, read, shuffle_partitions

EXACT = 8
LANES = 128
TRIPLE = 3
_IN_LINE = texts.byte_class(set(range(256)) - {10})
_IN_WORD = texts.byte_class(set(range(256)) - set(b" \t\n\v\f\r"))


def vectors(column: pa.Array) -> np.ndarray:
    """A row of ``EXACT + LANES`` 32-bit numbers per text; null counts as empty."""
    data, offsets = texts.flat(column)
    starts, ends, firsts = texts.find_words(data, offsets, _IN_LINE)
    lines = texts.hash_words(data, starts, ends, False)
    steps = np.arange(1, EXACT // 2 + 1, dtype=np.uint64) << np.uint64(56)
    exact = texts.mix(lines[:, None] ^ steps).view(np.uint32).reshape(-1, EXACT)
    sums = np.concatenate([np.zeros((1, EXACT), np.uint32), np.cumsum(exact, 0, dtype=np.uint32)])
    # words are found inside lines: a line takes the part of a row here
    edges = np.append(starts, len(data))
    begin, end, per_line = texts.find_words(data, edges, _IN_WORD) if len(starts) else (starts, ends, np.zeros(1, int))
    triples, first = texts.shingles(texts.hash_words(data, begin, end, False), per_line, TRIPLE)
    row = np.repeat(np.arange(len(column)), np.diff(first[firsts]))
    cell = row * LANES + (triples % np.uint64(LANES)).astype(np.int64)
    signs = 1.0 - 2.0 * ((triples >> np.uint64(40)) & np.uint64(1))
    counts = np.bincount(cell, signs, len(column) * LANES).astype(np.int64).astype(np.uint32)
    return np.hstack([sums[firsts[1:]] - sums[firsts[:-1]], counts.reshape(-1, LANES)])


def written(rows: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in rows.astype("<u4")]


def combine(first: str, second: str, sign: int = 1) -> str:
    """The fingerprint after inserting (or, with ``sign`` -1, deleting) the paragraphs of another."""
    a, b = (np.frombuffer(bytes.fromhex(x), "<u4") for x in (first, second))
    return (a + b if sign > 0 else a - b).tobytes().hex()


def likeness(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """From 0 (nothing shared) to 1 (equal) per pair of rows."""
    a, b = (x[:, EXACT:].astype(np.uint32).view(np.int32).astype(float) for x in (first, second))
    size = np.sqrt((a * a).sum(1) * (b * b).sum(1))
    cosine = np.divide((a * b).sum(1), size, out=np.zeros(len(a)), where=size > 0)
    return np.where((first == second).all(1), 1.0, np.clip(cosine, 0.0, 1.0))


def fingerprint(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The id and ``fingerprint`` of every document; null, empty and blank-line texts have that of no paragraph."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.pieces(batches, text_col):
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(written(vectors(batch[text_col])), pa.string())],
                                             [id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, fingerprint string")


def _edit(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited one, whose last half is the next document's start.

    The next document is the one with the next smaller id, and the largest after the smallest. Ids
    are unique and not null. Documents are dealt into ranges of ids; the first of a range is also
    sent to the range before, so no task needs more than its own range.
    """
    ids = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # each bound is the largest id of a range, and ranges follow each other upwards
    bounds = range_bounds(ids, "id", shuffle_partitions(docs.sparkSession))
    low, high = ids.agg(F.min("id"), F.max("id")).first()
    place = range_number(F.col("id"), bounds)
    own = F.struct(place.alias("part"), F.lit(False).alias("guest"), F.col("id").alias("order"))
    beyond = F.struct((place + 1).alias("part"), F.lit(True).alias("guest"), F.col("id").alias("order"))
    around = F.struct(F.lit(0).alias("part"), F.lit(True).alias("guest"), F.lit((low or 0) - 1).alias("order"))
    last = F.lit(high).cast("long")
    copies = (F.when(F.col("id") == last, F.array(own, around))
              .when(F.col("id").isin(bounds), F.array(own, beyond)).otherwise(F.array(own)))
    dealt = ids.withColumn("to", F.explode(copies)).select("id", "text", "to.part", "to.guest", "to.order")
    dealt = dealt.repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions("part", F.desc("order"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in texts.pieces(batches, "text"):
            frame = pd.DataFrame({"id": batch["id"].to_pylist(), "text": batch["text"].to_pylist(),
                                  "part": batch["part"].to_pylist(), "guest": batch["guest"].to_pylist()})
            prints = vectors(batch["text"])
            if held is not None:
                frame, prints = pd.concat([held[0], frame]), np.vstack([held[1], prints])
            held = frame.iloc[-1:], prints[-1:]
            answered = ~frame["guest"].to_numpy()[:-1]
            own, following = frame.iloc[:-1][answered], frame.iloc[1:][answered]
            if len(own):
                edited = [_edit(a, b) for a, b in zip(own["text"], following["text"])]
                mine, theirs, changed = prints[:-1][answered], prints[1:][answered], vectors(pa.array(edited, pa.string()))
                out = {"id": own["id"].to_numpy(), "n_chars": own["text"].str.len().to_numpy(), "edited": edited,
                       "fingerprint": written(mine), "edited_fingerprint": written(changed),
                       "near_edited": likeness(mine, changed), "near_next": likeness(mine, theirs)}
                yield pa.RecordBatch.from_pydict(out)

    schema = ("id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    return dealt.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprints of all documents, and how near each is to its edited text and to the next document."""
    found = compare_with_next(read(spark, root, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")
