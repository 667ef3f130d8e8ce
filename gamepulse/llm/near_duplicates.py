"""Near-duplicate documents: MinHash banding, exact verification and connected components.

Documents with equal shingle sets form a class, and only one of a class goes on. Every class gets
the minima of many universal hashes. Bands of minima are the keys of buckets in which similar
documents meet; each member is compared with two leaders of its bucket, not with all others. Longer
bands, nested in the first, part crowded buckets into more and more alike ones with leaders of
their own. Pairs are confirmed on the full shingle sets. Alternating large-star and small-star
steps then join the links into components.

Buckets whose members are not all in one component by then may hide more links, as where many
documents share a template. Two sets that are alike enough share one of their rarest shingles, so
an exact join on those finds every remaining pair across components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.llm import texts
from gamepulse.llm.corpus import read, small_side, stored

WORDS = 5
PERCENT = 80
BANDS = 40
#: Minima in a band and in the longer bands that begin with it.
DEPTHS = (6, 9, 12, 16)
_WORD = texts.byte_class(set(range(256)) - set(b" \t\n\v\f\r"))


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, one text after another, and where each text's begin."""
    data, offsets = texts.flat(column)
    starts, ends, firsts = texts.find_words(data, offsets, _WORD)
    hashes, first = texts.shingles(texts.hash_words(data, starts, ends, True), firsts, words)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(column) + 1))


@cache
def _universal(count: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(11)
    return draw.integers(0, 1 << 32, count, np.uint32) | np.uint32(1), draw.integers(0, 1 << 32, count, np.uint32)


def set_minima(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Per non-empty set, a row with the minimum of each hash."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(values * a + b, firsts) for a, b in zip(*_universal(BANDS * DEPTHS[0]))], 1)


def band_keys(minima: np.ndarray) -> np.ndarray:
    """Per row of minima, a row of keys: for each band, one per depth."""
    columns, keys = minima.T.copy(), []
    for band in range(BANDS):
        key = np.full(len(minima), band, np.uint64)
        for depth in range(DEPTHS[-1]):
            key = texts.mix(key * np.uint64(31) + columns[(band * DEPTHS[0] + depth) % len(columns)])
            if depth + 1 in DEPTHS:
                keys.append(key)
    return np.stack(keys, 1).view(np.int64)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: number of shingles, a key that equal sets share, and the minima, which take less room than band keys."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.pieces(batches, "text"):
            hashes, firsts = shingle_sets(batch["text"], words)
            sizes = np.diff(firsts)
            some = np.flatnonzero(sizes)
            if not len(some):
                sums, minima = np.zeros((0, 2), np.uint64), np.zeros((0, BANDS * DEPTHS[0]), np.uint32)
            else:
                wide = np.stack([texts.mix(hashes), texts.mix(hashes ^ np.uint64(0x5851F42D4C957F2D))], 1)
                sums, minima = np.add.reduceat(wide, firsts[some]), set_minima(hashes, firsts[some])
            same, least = [None] * len(sizes), [None] * len(sizes)
            for row, total, values in zip(some, sums, minima):
                same[row], least[row] = total.tobytes(), values.tobytes()
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
                                              pa.array(least, pa.binary())], ["id", "n_shingles", "same", "minima"])

    return docs.mapInArrow(run, "id long, n_shingles long, same binary, minima binary")


def _members(classes: DataFrame) -> DataFrame:
    """A row per class and band, with the bucket keys of all depths."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f"d{depth}" for depth in DEPTHS]
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                minima = np.frombuffer(b"".join(batch["minima"].to_pylist()), np.uint32).reshape(batch.num_rows, -1)
                keys = band_keys(minima).reshape(-1, len(DEPTHS))
                ids = np.repeat(batch["id"].to_numpy(), BANDS)
                sizes = np.repeat(batch["n_shingles"].to_numpy(), BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, sizes, *keys.T.copy())], ["id", "n_shingles", *names])

    columns = ", ".join(f"d{depth} long" for depth in DEPTHS)
    return classes.select("id", "n_shingles", "minima").mapInArrow(run, f"id long, n_shingles long, {columns}")


def _candidates(classes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The members of shared buckets, and pairs of a member and a leader; sizes too far apart are left out."""
    members, pairs = _members(classes), None
    for depth in DEPTHS:
        key = f"d{depth}"
        by_id = F.struct("id", "n_shingles")
        by_draw = F.struct(F.hash("id", key).alias("draw"), "id", "n_shingles")
        leaders = (members.groupBy(key).agg(F.min(by_id).alias("a"), F.min(by_draw).alias("b"), F.count("*").alias("n"))
                   .where("n > 1").select(key, F.struct("a.id", "a.n_shingles").alias("a"), F.struct("b.id", "b.n_shingles").alias("b")))
        leaders = stored(leaders, "bucket-leaders")
        met = members.join(small_side(leaders), key)
        if depth == DEPTHS[0]:
            # longer bands can only meet where the first ones do
            members = stored(met.select(*members.columns), "bucket-members")
            met = members.join(small_side(leaders), key)
        found = met.select("id", "n_shingles", F.explode(F.array("a", "b")).alias("led"))
        found = found.where("id <> led.id and 100 * least(n_shingles, led.n_shingles) >= "
                            f"{percent} * greatest(n_shingles, led.n_shingles)")
        found = found.select(F.least("id", "led.id").alias("a"), F.greatest("id", "led.id").alias("b"))
        pairs = found if pairs is None else pairs.unionByName(found)
    return members, stored(pairs.distinct(), "candidate-pairs")


def _full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the documents with the given ids."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.pieces(batches, "text"):
            hashes, firsts = shingle_sets(batch["text"], words)
            sets = pa.ListArray.from_arrays(firsts.astype(np.int32), hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["id"], sets], ["id", "shingles"])

    wanted = docs.join(small_side(stored(ids.distinct(), "compared-ids")), "id", "left_semi")
    return stored(wanted.mapInArrow(run, "id long, shingles array<long>"), "shingle-sets")


def _undecided(members: DataFrame, joined: DataFrame) -> DataFrame:
    """The members, with their components, of buckets that hold several components and pairs not compared."""
    key = f"d{DEPTHS[0]}"
    placed = members.select("id", key).join(small_side(joined), "id", "left")
    placed = placed.select("id", key, F.coalesce("component_id", "id").alias("component_id"))
    mixed = placed.groupBy(key).agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"), F.count("*").alias("n"))
    mixed = stored(mixed.where("n > 2 and low < high").select(key), "mixed-buckets")
    return stored(placed.join(small_side(mixed), key, "left_semi").select("id", "component_id").distinct(), "undecided")


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """Per set the shingles of which a set alike enough has at least one, with their ``place`` by rarity.

    Of two such sets, the smaller (or either, if equal) has one among those marked ``early``. This
    holds for any common order of the shingles. Those found in one component only come first in it and
    are left out, as they link nothing; the others follow by the exact number of sets that have them.
    """
    rows = sets.select("id", "component_id", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    spread = rows.groupBy("shingle").agg(F.count("*").alias("held"), F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    rows = rows.join(spread.where("low < high").select("shingle", "held"), "shingle")
    of_set = Window.partitionBy("id")
    place = F.col("n") - F.count("*").over(of_set) + F.row_number().over(of_set.orderBy("held", "shingle")) - 1
    rows = rows.withColumn("place", place).where(f"place <= n - ceil({percent} * n / 100)")
    return rows.select("shingle", "id", "component_id", "n", "place", F.expr(f"place <= n - ceil({2 * percent} * n / {100 + percent})").alias("early"))


def _across(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets in different components that can be alike enough by their rarest shingles.

    Rows first meet the components that have their shingle, so members of one component never meet.
    """
    rows = stored(_rarest(sets, percent), "rarest-shingles")
    early = rows.where("early").select("shingle", F.col("component_id").alias("other"), F.struct("id", "n", "place").alias("small"))
    others = stored(early.groupBy("shingle", "other").agg(F.min("small.n").alias("least")), "shingle-components")
    met = rows.join(small_side(others), "shingle").where("component_id <> other and least <= n")
    held = stored(early.join(small_side(stored(met.select("shingle", "other").distinct(), "met-components")), ["shingle", "other"], "left_semi"), "met-sets")
    pairs = met.join(small_side(held), ["shingle", "other"]).where(
        f"small.n <= n and 100 * small.n >= {percent} * n and "
        f"{100 + percent} * least(small.n - small.place, n - place) >= {percent} * (small.n + n)")
    return stored(pairs.select(F.least("id", "small.id").alias("a"), F.greatest("id", "small.id").alias("b")).distinct(), "rare-pairs")


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    alike = 100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)
    return pairs.join(first, "a").join(second, "b").where(alike).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """For every linked id its ``component_id``, the smallest id that links lead to.

    ``links`` has two ids per row, ``a`` and ``b``. Each round links every id's larger neighbours,
    then its smaller ones, to the smallest id next to it, until all links lead to the smallest.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:  # every neighbour
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:  # smaller neighbours only
            edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        joined = edges.join(small_side(stored(least, "least-neighbours")), "a")
        if larger:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = joined.select("b", "m").unionByName(least.select(F.col("a").alias("b"), "m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        return stored(moved.where("a <> b").distinct(), "star-links")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        edges = star(star(edges, True), False)
        before, now = now, state(edges)
    ends = edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(ends)


def find_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The id of every document, ``n_shingles``, ``component_id`` and whether it is ``kept``.

    Shingles are ``words`` consecutive words, with A-Z in lower case; a shorter text is one shingle.
    Documents are linked if their shared shingles are at least ``percent`` in a hundred of all that
    either has. The one with the smallest id of each group is kept. Null and wordless texts have no
    shingle and are linked with nothing. Ids are whole numbers, unique and not null; other columns
    are not used.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(docs, words), "sketches")
    classes = stored(sketches.where("same is not null").groupBy("same").agg(F.min("id").alias("class")), "set-classes")
    ids = sketches.select("id", "n_shingles", "same").join(classes, "same", "left")
    ids = stored(ids.select("id", "n_shingles", F.coalesce("class", "id").alias("class")), "classified")
    leading = sketches.join(ids.where("n_shingles > 0 and id = class").select("id"), "id", "left_semi")
    members, pairs = _candidates(leading, percent)
    sets = _full_sets(docs, members.select("id"), words)
    joined = stored(components(_confirmed(sets, pairs, percent)), "components")
    undecided = sets.join(small_side(_undecided(members, joined)), "id")
    more = stored(_confirmed(sets, _across(undecided, percent), percent), "links-across")
    if not more.isEmpty():
        joined = stored(components(more.unionByName(joined.select(F.col("id").alias("a"), F.col("component_id").alias("b")))), "components")
    out = ids.join(small_side(joined.withColumnRenamed("id", "class")), "class", "left").withColumn("component_id", F.coalesce("component_id", "class"))
    return out.select(F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of four words."""
    return find_groups(read(spark, root, "documents"), words=4)
