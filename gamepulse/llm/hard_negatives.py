"""Hard negatives: rows that score close to a positive of an anchor but have another label.

Vectors are searched in buckets of similar length, longest first. A bucket holds, for each coordinate,
its rows in the order of that coordinate. An anchor that needs at least a certain score can only find it
among rows whose value in the anchor's largest coordinates lies in a feasible range; rows outside any of
these ranges are never looked at, and the others are verified with exact inner products. The needed
score rises as better rows turn up. Anchors for which the ranges leave most of a bucket are verified
against the whole bucket in one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.llm.corpus import stored

POSITIVES = 5
NEGATIVES = 3
#: A negative's score lies between these shares of the positive's, in a hundred.
LOW_PERCENT, HIGH_PERCENT = 50, 95
SCALE = 256
#: Queries that meet all rows together, and shares into which the rows are dealt for that.
BLOCK, SHARES = 4096, 32
#: Coordinates whose feasible ranges are intersected, and the part of a bucket worth the trouble.
FOCUS, SPARSE = 3, 1 / 4
#: Scores from sums of products below this are exact in doubles.
EXACT = 1 << 53


class Bucket:
    """Rows of similar length with a sorted list for every coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.longest = self.lengths.max()
        unit = vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.order = np.argsort(unit, axis=0)
        self.lists = np.take_along_axis(unit, self.order, 0)

    def candidates(self, query: np.ndarray, least: float) -> np.ndarray | None:
        """Rows that may score ``least`` or more against ``query``; None stands for all of them."""
        length = np.linalg.norm(query)
        if not least > 0 or not length:
            return None
        cosine = least / (length * self.longest) - 1e-9 if self.longest else 2.0
        if cosine > 1:
            return np.zeros(0, np.int64)
        focus = np.argsort(-np.abs(query))[:FOCUS]
        angle, slack = np.arccos(np.clip(query[focus] / length, -1, 1)), np.arccos(max(cosine, -1.0))
        low = np.cos(np.minimum(np.pi, angle + slack)) - 1e-9
        high = np.cos(np.maximum(0, angle - slack)) + 1e-9
        ranges = [(np.searchsorted(self.lists[:, f], a), np.searchsorted(self.lists[:, f], b, "right")) for f, a, b in zip(focus, low, high)]
        if min(b - a for a, b in ranges) > SPARSE * len(self.ids):
            return None
        found = None
        for f, (a, b) in zip(focus, ranges):
            rows = self.order[a:b, f]
            found = rows if found is None else np.intersect1d(found, rows, assume_unique=True)
        return found


class Search:
    """The best ``k`` rows found so far for each query of a block."""

    def __init__(self, queries: dict[str, np.ndarray], k: int, same_label: bool):
        self.q, self.k, self.same_label = queries, k, same_label
        self.least = queries["low"].astype(float)
        self.best = np.zeros((0, 3), np.int64)  # query, score, row id

    def look(self, bucket: Bucket) -> None:
        dense, found = [], [self.best]
        for i, query in enumerate(self.q["vectors"]):
            rows = bucket.candidates(query, self.least[i])
            if rows is None:
                dense.append(i)
            elif len(rows):
                found.append(self._verified(np.array([i]), bucket, rows))
        for at in range(0, len(dense), 256):
            found.append(self._verified(np.array(dense[at : at + 256]), bucket, slice(None)))
        self._keep(np.concatenate(found))

    def _verified(self, queries: np.ndarray, bucket: Bucket, rows) -> np.ndarray:
        scores = self.q["vectors"][queries] @ bucket.vectors[rows].T
        ids = bucket.ids[rows]
        fits = (self.q["labels"][queries][:, None] == bucket.labels[rows]) == self.same_label
        fits &= (self.q["ids"][queries][:, None] != ids) & (scores <= self.q["high"][queries][:, None])
        least = self.least[queries]
        if len(ids) > self.k:  # at least k rows of this bucket reach the k-th highest score
            reached = np.partition(np.where(fits, scores, -np.inf), len(ids) - self.k, axis=1)[:, len(ids) - self.k]
            least = np.maximum(least, reached)
        query, row = np.nonzero(fits & (scores >= least[:, None]))
        return np.column_stack([queries[query], scores[query, row].astype(np.int64), ids[row]])

    def _keep(self, found: np.ndarray) -> None:
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        first = np.searchsorted(found[:, 0], np.arange(len(self.least)))
        place = np.arange(len(found)) - first[found[:, 0]]
        last = found[place == self.k - 1]
        self.least[last[:, 0]] = np.maximum(self.least[last[:, 0]], last[:, 1])
        self.best = found[place < self.k]


def best_rows(queries: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows for each query by score, then smaller id, as ``id``, ``tag``, ``rank``, ``found``, ``score``.

    ``queries`` have an ``id``, a ``tag`` that tells queries of one id apart, a ``label``, a ``vec`` and
    the lowest and highest score wanted, ``low`` and ``high``. Rows with the query's own id are left
    out, and so are those of other labels, or without ``same_label`` those of its label. Vectors of
    different dimensions never meet. Every block of queries meets all rows, dealt into shares.
    """
    blocks = max(1, -(-queries.count() // BLOCK))
    names = ["kind", "id", "tag", "label", "vec", "low", "high"]
    asked = queries.withColumn("kind", F.lit(0)).select(*names, (F.xxhash64("id") % blocks + blocks).alias("block"),
                                                        F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    asked = asked.withColumn("block", F.col("block") % blocks)
    nothing = [F.lit(None).cast("long").alias(name) for name in ("low", "high")]
    met = rows.select(F.lit(1).alias("kind"), "id", F.lit(None).cast("long").alias("tag"), "label", "vec", *nothing,
                      F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                      F.pmod(F.xxhash64("id"), F.lit(SHARES)).cast("int").alias("share"))
    group = ["dims", "block", "share"]
    dealt = asked.unionByName(met).withColumn("dims", F.size("vec"))
    length = F.aggregate("vec", F.lit(0.0), lambda total, x: total + x * x)
    dealt = dealt.repartition(*group).withColumn("length", length).sortWithinPartitions(*group, "kind", F.desc("length")).drop("length")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, search, waiting = None, None, []

        def result() -> Iterator[pa.RecordBatch]:
            if search is not None and len(search.best):
                query, score, found = search.best.T
                columns = [search.q["ids"][query], search.q["tags"][query], found, score]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["id", "tag", "found", "score"])

        for batch in batches:
            keys = np.column_stack([batch[name].to_numpy() for name in (*group, "kind")])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for at, to in zip([0, *cuts], [*cuts, len(keys)]):
                part, key, kind = batch.slice(at, to - at), tuple(keys[at, :3]), keys[at, 3]
                if key != now:
                    yield from result()
                    now, search, waiting = key, None, []
                if kind == 0:
                    waiting.append(part)
                    continue
                if waiting:
                    search, waiting = Search(_queries(pa.Table.from_batches(waiting).combine_chunks()), k, same_label), []
                if search is not None:
                    search.look(Bucket(part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vec"])))
        yield from result()

    found = dealt.mapInArrow(run, "id long, tag long, found long, score long")
    order = Window.partitionBy("id", "tag").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("id", "tag", "rank", "found", "score")


def _matrix(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)
    largest = np.abs(matrix).max(initial=0)
    if largest * largest * matrix.shape[1] >= EXACT:
        raise ValueError(f"a component of {largest:g} after scaling is too large for exact scores")
    return matrix


def _queries(table: pa.Table) -> dict[str, np.ndarray]:
    column = lambda name: table[name].combine_chunks()
    return {"ids": column("id").to_numpy(), "tags": column("tag").to_numpy(), "labels": column("label").to_numpy(),
            "low": column("low").to_numpy(), "high": column("high").to_numpy(), "vectors": _matrix(column("vec"))}


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT, id_col: str = "vec_id",
         label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """The hardest negatives for every anchor and each of its positives.

    A component ``x`` counts as ``floor(256 * x)``, so scores are whole numbers and exact. An anchor's
    positives are the ``positives`` rows of its label with the highest inner products. For each, the
    first ``negatives`` rows of other labels are returned whose score lies between ``low_percent`` and
    ``high_percent`` in a hundred of the positive's; equal scores are ordered by id. Labels and ids are
    whole numbers. Rows with a null id, label, vector or component, or a component that is not finite,
    take no part. Equal rows with different ids each count. ``is_anchor`` is a condition on ``vectors``,
    whose other columns are not used. Without anchors, positives or rows in range there are no rows.
    """
    sound = f"exists({vector_col}, x -> x is null or isnan(x) or abs(x) = double('infinity')) = false"
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.expr(sound)).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), is_anchor.alias("anchor"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE)).alias("vec"))
    rows = stored(rows, "whole-number-vectors")
    anchors = rows.where("anchor").drop("anchor")
    widest = F.lit(EXACT).cast("long")
    near = best_rows(anchors.select("*", F.lit(0).cast("long").alias("tag"), (-widest).alias("low"), widest.alias("high")), rows, positives, True)
    near = stored(near.select("id", F.col("found").alias("tag"), F.col("score").alias("positive")), "positives")
    wanted = near.join(anchors, "id").select(
        "id", "tag", "label", "vec", F.ceil(F.expr(f"cast({low_percent} * positive as decimal(20, 0)) / 100")).cast("long").alias("low"),
        F.floor(F.expr(f"cast({high_percent} * positive as decimal(20, 0)) / 100")).cast("long").alias("high"))
    found = best_rows(wanted.where("low <= high"), rows, negatives, False)
    return found.join(near, ["id", "tag"]).select(
        F.col("id").alias("anchor_id"), F.col("tag").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        F.col("positive").alias("positive_score"), F.col("score").alias("negative_score"))
