"""Collocations: phrases whose words occur together far more often than each part alone.

A first pass counts hashes of all phrases and finds those that are frequent at all. In the second, every slice of
texts gets an FM-index over the ids of such words: the words before and after each occurrence, in the
order of what follows and of what precedes it. A phrase is a pair of intervals, one in either order, and
all phrases of a length are found at once by extending those one word shorter, to the left and to the
right in turn. Only counts leave a slice. Spark adds them up, cuts each frequent phrase at its weakest
point and drops those that are mere parts of a longer one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.llm import texts
from gamepulse.llm.corpus import read, stored

MAX_WORDS = 3
MIN_COUNT = 10
#: A phrase goes if a longer one that holds it has this share of its occurrences, in a hundred.
CONTAINED_PERCENT = 50
TOP = 2000
#: Text bytes in one index; bounds a task's memory. One longer text is indexed alone.
INDEX_BYTES = 2 << 20
#: Phrases are told apart by so many bits when frequent ones are looked up, and by more when counted.
CELL_BITS, KEY_BITS = 26, 32
#: Keys are counted in blocks that agree in all but so many bits.
BLOCK_BITS = 22
#: Keys that a task sums up before it passes their counts on; bounds its memory.
KEYS_AT_ONCE = 1 << 23
_NO_LANGUAGE = "und"
_BREAK = texts.byte_class(b".,;:!?\n\v\f\r")
_IN_WORD = ~(_BREAK | texts.byte_class(b" \t"))


class PhraseIndex:
    """An FM-index of ``ids`` and of their reverse, exact for contexts of up to ``depth`` words.

    Words have ids from 1; a 0 ends every run of words that phrases may not leave.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        ids = np.append(0, ids)  # a 0 at either end: then both orders have each word as often as ``ids``
        padded = np.pad(ids, depth)
        at = np.arange(len(ids)) + depth
        by_next = at[np.lexsort([padded[at + i] for i in reversed(range(depth))])]
        by_last = at[np.lexsort([padded[at - i] for i in reversed(range(depth))])]
        self.before, self.after = padded[by_next - 1], padded[by_last + 1]
        self.counts = np.bincount(ids)
        self.firsts = np.cumsum(self.counts) - self.counts
        self.depth = depth

    def _extended(self, neighbours: np.ndarray, near: np.ndarray, far: np.ndarray, sizes: np.ndarray):
        """All one-word extensions of the phrases with the given intervals.

        ``near`` begins the intervals of the order whose ``neighbours`` are added, ``far`` those of the
        other order. Returns the extended phrase, the new word, both new beginnings and the sizes.
        """
        offsets = np.cumsum(sizes) - sizes
        phrase = np.repeat(np.arange(len(sizes)), sizes)
        rows = np.arange(len(phrase)) + (near - offsets)[phrase]
        keys, first, count = np.unique(phrase * len(self.counts) + neighbours[rows], return_index=True, return_counts=True)
        phrase, word = np.divmod(keys, len(self.counts))
        # where each neighbour's row leads: its word's rows come first by word, then in the old order
        leads = np.empty(len(neighbours), np.int64)
        leads[np.argsort(neighbours, kind="stable")] = np.arange(len(neighbours))
        within = np.cumsum(count) - count - offsets[phrase]
        inside = word > 0
        columns = phrase, word, leads[rows[first]], far[phrase] + within, count
        return [column[inside] for column in columns]

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length up to ``depth``: the word ids of all phrases, one phrase a row, and their counts."""
        words = np.flatnonzero(self.counts[1:])[:, None] + 1
        sizes = self.counts[words[:, 0]]
        by_next = by_last = self.firsts[words[:, 0]]
        yield words, sizes
        for length in range(2, self.depth + 1):
            if length % 2:
                phrase, word, by_last, by_next, sizes = self._extended(self.after, by_last, by_next, sizes)
                words = np.column_stack([words[phrase], word])
            else:
                phrase, word, by_next, by_last, sizes = self._extended(self.before, by_next, by_last, sizes)
                words = np.column_stack([word, words[phrase]])
            yield words, sizes


class _Tokens:
    """The words of a slice of texts: where they stand, which pieces they share, and their keys.

    Keys of words and phrases are 64-bit hashes that differ between languages.
    """

    def __init__(self, batch: pa.RecordBatch):
        self.data, offsets = texts.flat(batch["text"])
        self.starts, self.ends, firsts = texts.find_words(self.data, offsets, _IN_WORD)
        self.row = np.repeat(np.arange(batch.num_rows), np.diff(firsts))
        words = texts.hash_words(self.data, self.starts, self.ends, True)
        self.keys = texts.mix(words ^ batch["language"].to_numpy().view(np.uint64)[self.row])
        breaks = np.cumsum(_BREAK[self.data])[self.starts]
        self.joined = (self.row[1:] == self.row[:-1]) & (breaks[1:] == breaks[:-1])

    def phrase_keys(self, max_words: int) -> Iterator[np.ndarray]:
        """For each length up to ``max_words``: the keys of all phrases, in order."""
        keys, joined = self.keys, np.ones(len(self.keys), bool)
        yield keys
        for length in range(2, max_words + 1):
            keys = _longer(keys[:-1], self.keys[length - 1 :])
            joined = joined[:-1] & self.joined[length - 2 :]
            yield keys[joined]


def _longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The keys of phrases with one more word at their end."""
    return texts.mix(phrases * np.uint64(31) + words)


def _cells(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _packed(keys: np.ndarray, min_count: int) -> pa.RecordBatch:
    """How often each key occurs, up to ``min_count``: three bytes a key instead of a row."""
    keys, counts = np.unique(keys, return_counts=True)
    counts = np.minimum(counts, min_count).astype(np.min_scalar_type(min_count))
    parts = np.bincount(keys >> np.uint32(16), minlength=1 << KEY_BITS - 16).astype(np.uint32).reshape(-1, 1 << BLOCK_BITS - 16)
    ends = np.cumsum(parts.sum(1))
    low, rows = keys.astype(np.uint16), []
    for block in np.flatnonzero(parts.any(1)):
        at = slice(ends[block - 1] if block else 0, ends[block])
        rows.append((int(block), parts[block].tobytes(), low[at].tobytes(), counts[at].tobytes()))
    columns = zip(*rows) if rows else ([], [], [], [])
    types = pa.int32(), pa.binary(), pa.binary(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["block", "parts", "low", "counts"])


def _frequent_cells(docs: DataFrame, max_words: int, min_count: int) -> np.ndarray:
    """A bit for each cell of keys that has a phrase with at least ``min_count`` occurrences.

    However many phrases there are, this takes ``2 ** CELL_BITS`` bits. Keys are counted by half of their
    bits to move less; phrases that then pass for frequent ones are merely counted again.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in texts.pieces(batches, "text", INDEX_BYTES):
            for keys in _Tokens(batch).phrase_keys(max_words):
                held.append((keys >> np.uint64(64 - KEY_BITS)).astype(np.uint32))
                size += len(keys)
            if size >= KEYS_AT_ONCE:
                yield _packed(np.concatenate(held), min_count)
                held, size = [], 0
        if size:
            yield _packed(np.concatenate(held), min_count)

    def frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            cells = (total.reshape(-1, 1 << KEY_BITS - CELL_BITS) >= min_count).any(1)
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(cells, bitorder="little").tobytes()])], ["block", "bits"])

        current, total = None, np.zeros(1 << BLOCK_BITS, np.uint32)
        for batch in batches:
            for block, *packed in zip(*(column.to_pylist() for column in batch.columns)):
                if block != current:
                    if current is not None:
                        yield found()
                    current, total[:] = block, 0
                parts, low, counts = (np.frombuffer(x, t) for x, t in zip(packed, (np.uint32, np.uint16, np.min_scalar_type(min_count))))
                total[np.repeat(np.arange(len(parts)) << 16, parts) + low] += counts
        if current is not None:
            yield found()

    counted = docs.mapInArrow(count, "block int, parts binary, low binary, counts binary")
    blocks = counted.repartition("block").sortWithinPartitions("block").mapInArrow(frequent, "block int, bits binary")
    bits = np.zeros((1 << CELL_BITS) // 8, np.uint8)
    for block, found in blocks.collect():
        bits[block * len(found) : (block + 1) * len(found)] = np.frombuffer(found, np.uint8)
    return bits


def phrase_counts(docs: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """How often each phrase of up to ``max_words`` words occurs per language, and, as phrase "", all words.

    All phrases with at least ``min_count`` occurrences are there. A first pass over the texts finds out
    which others need no count, and which words no index: those without a frequent neighbour.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(_NO_LANGUAGE)).alias("lang"), F.col("text").cast("string"))
    docs = docs.withColumn("language", F.xxhash64("lang"))
    shared = docs.sparkSession.sparkContext.broadcast(_frequent_cells(docs, max_words, min_count))

    def frequent(keys: np.ndarray) -> np.ndarray:
        cells = _cells(keys)
        return (shared.value[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)

    def counted(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
        found = _Tokens(batch)
        totals = np.bincount(found.row, minlength=batch.num_rows)
        yield batch["lang"], pa.array([""] * len(totals)), totals
        known = frequent(found.keys)
        linked = found.joined & known[:-1] & known[1:] & frequent(_longer(found.keys[:-1], found.keys[1:]))
        distinct, first, ids = np.unique(found.keys[known], return_index=True, return_inverse=True)
        at = np.flatnonzero(known)[first]
        raw = found.data.tobytes()
        words = pc.ascii_lower(pa.array([raw[a:b].decode() for a, b in zip(found.starts[at], found.ends[at])], pa.string()))
        lang = batch["lang"].take(pa.array(found.row[at]))
        # words without a frequent neighbour need no index
        before, after = np.append(False, linked)[known], np.append(linked, False)[known]
        alone = np.bincount(ids[~before & ~after], minlength=len(distinct))
        yield lang, words, alone
        runs, last = ids[before | after] + 1, ~after[before | after]
        index = PhraseIndex(np.insert(runs, np.flatnonzero(last) + 1, 0), max_words)
        for phrases, counts in index.phrases():
            keys = distinct[phrases[:, 0] - 1]
            for column in phrases.T[1:]:
                keys = _longer(keys, distinct[column - 1])
            some = frequent(keys)
            phrases, counts = phrases[some], counts[some]
            parts = [words.take(pa.array(column - 1)) for column in phrases.T]
            yield lang.take(pa.array(phrases[:, 0] - 1)), pc.binary_join_element_wise(*parts, " "), counts

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.pieces(batches, "text", INDEX_BYTES):
            for lang, phrase, counts in counted(batch):
                some = pa.array(counts > 0)
                yield pa.RecordBatch.from_arrays([lang.filter(some), phrase.filter(some), pa.array(counts).filter(some)], ["lang", "phrase", "n"])

    return docs.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _weakest_cut(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Each candidate with the counts ``l`` and ``r`` of its parts and the ``score`` at its weakest cut.

    The score is a million times ``a * a / (l * r)``, rounded down, in exact decimals.
    """
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, size(split(phrase, ' ')) - 1)")).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substr(phrase, length(left) + 2)"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    a, l, r = (f"cast({name} as decimal(15, 0))" for name in "alr")
    cuts = cuts.withColumn("score", F.expr(f"cast((cast(1000000 as decimal(7, 0)) * ({a} * {a})) div ({l} * {r}) as long)"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _longest_holding(candidates: DataFrame) -> DataFrame:
    """For each phrase inside a longer candidate, the count of the most frequent such candidate."""
    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1),
                      k -> transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))""")
    longer = candidates.withColumn("words", F.split("phrase", " ")).where("size(words) > 2")
    return longer.select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("holding"))


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                 contained_percent: int = CONTAINED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    ``docs`` has ``text`` and ``lang``; other columns are not used. Texts are split at sentence marks
    and line ends, then at blanks, with A-Z in lower case. Phrases have 2 to ``max_words`` words and at
    least ``min_count`` occurrences ``a``. A phrase is scored at its weakest cut into two parts, with
    counts ``l`` and ``r``; ``n`` counts all words of the language. It is left out if a longer phrase
    that holds it has at least ``contained_percent`` in a hundred of its occurrences. Equal scores are
    ordered by count, then by phrase. Null texts count as empty, null languages as "und", repeated
    rows each count, and whole texts are used however long. Without frequent phrases there are no rows.
    """
    counts = stored(phrase_counts(docs, max_words, min_count).where(F.col("n") >= min_count), "phrase-counts")
    candidates = counts.where("phrase like '% %'").withColumnRenamed("n", "a")
    held = F.coalesce(100 * F.col("holding") >= contained_percent * F.col("a"), F.lit(False))
    kept = candidates.join(_longest_holding(candidates), ["lang", "phrase"], "left").where(~held).select("lang", "phrase", "a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _weakest_cut(kept, counts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The firmest phrases of two and three words in every language of the documents."""
    return collocations(read(spark, root, "documents"))
