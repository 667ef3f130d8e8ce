"""Finding benchmark passages in training documents by winnowing.

Words are hashed in runs of ``RUN``. Of every window of neighbouring runs only the least hash is
kept as a fingerprint, on both sides alike. A passage of ``WINDOW`` words that a document shares
with an item holds a whole window of runs, so the two share at least one fingerprint. Around each shared fingerprint, the document's windows are then
looked up among the distinct windows of all items.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.llm import texts
from gamepulse.llm.corpus import read, stored

WINDOW = 10
RUN = 5
#: Benchmark text matched in one pass over the documents; a larger benchmark takes several passes.
BLOCK_BYTES = 32 << 20
_WORD = texts.byte_class([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = texts.flat(column)
    starts, ends, firsts = texts.find_words(data, offsets, _WORD)
    return texts.hash_words(data, starts, ends, True), firsts


def winnow(words: np.ndarray, firsts: np.ndarray, run: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of rows and the places of their runs: the least run of each ``window`` words."""
    hashes, at = texts.hash_runs(words, firsts, run)
    span = window - run + 1
    n = len(hashes) - span + 1
    if n <= 0:
        return hashes[:0], at[:0]
    least, where = hashes[:n].copy(), np.arange(n)
    for j in range(1, span):
        later = hashes[j : j + n]
        better = later <= least
        least[better], where[better] = later[better], np.flatnonzero(better) + j
    where = np.unique(where[at[span - 1 :] - at[:n] == span - 1])  # windows inside one row
    return hashes[where], at[where]


def _hashes(words: np.ndarray, begin: np.ndarray, length: int) -> np.ndarray:
    total = np.zeros(len(begin), np.uint64)
    for j in range(length):
        total = texts.mix(total + words[begin + j])
    return total


class Windows:
    """The distinct windows of one length among some items, each with all items that have it."""

    def __init__(self, words: np.ndarray, begin: np.ndarray, item: np.ndarray, length: int):
        hashes = _hashes(words, begin, length)
        order = np.lexsort((item, hashes))
        hashes, begin, item = hashes[order], begin[order], item[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (item[1:] != item[:-1])
        hashes, begin, self.items = hashes[new], begin[new], item[new]
        self.hashes, self.edges = np.unique(hashes, return_index=True)
        self.words, self.begin, self.length = words, begin[self.edges], length
        self.edges = np.append(self.edges, len(self.items))

    def find(self, words: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the places ``begin`` start a window, and the windows' numbers."""
        hashes = _hashes(words, begin, self.length)
        number = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        same = self.hashes[number] == hashes
        begin, number = begin[same], number[same]
        same = np.ones(len(begin), bool)
        for j in range(self.length):
            same &= words[begin + j] == self.words[self.begin[number] + j]
        return begin[same], number[same]


class Benchmark:
    """The fingerprints and windows of some benchmark items.

    A window that many items share, such as one of a common prompt, is held and found once.
    """

    def __init__(self, items: pa.Table, window: int, run: int):
        column = items["text"].combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        self.ids, self.window, self.run = items["item_id"].to_pylist(), window, run
        words, firsts = _words(column)
        self.prints = np.unique(winnow(words, firsts, run, window)[0])
        sizes, self.windows = np.diff(firsts), []
        for length in range(1, window + 1):
            _, begin = texts.hash_runs(words, firsts, length)
            item = np.searchsorted(firsts, begin, "right") - 1
            keep = sizes[item] >= length if length == window else sizes[item] == length
            if keep.any():
                self.windows.append(Windows(words, begin[keep], item[keep], length))

    def occurrences(self, words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, Windows]]:
        """Where windows begin in the documents, their numbers, and the windows of that length."""
        for windows in self.windows:
            if windows.length < self.window:
                _, begin = texts.hash_runs(words, firsts, windows.length)
            else:  # only around shared fingerprints
                prints, at = winnow(words, firsts, self.run, self.window)
                at = at[np.isin(prints, self.prints)]
                row = np.searchsorted(firsts, at, "right") - 1
                begin = at[:, None] - np.arange(self.window - self.run + 1)
                begin = np.unique(begin[(begin >= firsts[row][:, None]) & (begin + self.window <= firsts[row + 1][:, None])])
            yield *windows.find(words, begin), windows


def _search(batch: pa.RecordBatch, benchmark: Benchmark) -> tuple[list[int], list[list[int]], list[list]]:
    """Per document: its number of words, the words inside a window, and the items with a window."""
    words, firsts = _words(batch["text"])
    hit = np.zeros(len(words) + 1, np.int64)
    items: list[dict] = [{} for _ in range(batch.num_rows)]
    for begin, number, windows in benchmark.occurrences(words, firsts):
        np.add.at(hit, begin, 1)
        np.add.at(hit, begin + windows.length, -1)
        docs = np.searchsorted(firsts, begin, "right") - 1
        pairs = np.unique(docs * len(windows.hashes) + number)
        docs, number = np.divmod(pairs, max(1, len(windows.hashes)))
        for doc, found in zip(docs.tolist(), number.tolist()):
            held = windows.items[windows.edges[found] : windows.edges[found + 1]]
            items[doc].update(dict.fromkeys(held.tolist()))
    covered = np.flatnonzero(np.cumsum(hit[:-1]) > 0)
    edges = np.searchsorted(covered, firsts)
    places = [(covered[edges[d] : edges[d + 1]] - firsts[d]).tolist() if edges[d] < edges[d + 1] else []
              for d in range(batch.num_rows)]
    return np.diff(firsts).tolist(), places, [list({benchmark.ids[i] for i in found}) for found in items]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, run: int = RUN,
                  text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (places of words in a benchmark window) and ``items`` to every document.

    A window is ``window`` consecutive words of an item (``item_id``, ``text``); an item of fewer
    words, but not none, is one window. Case of A-Z and marks between words don't count. ``items``
    lists each item with an occurring window once. A null text has no words; null items have no
    window. Columns of ``docs`` that bear one of the three new names are replaced; all others stay.
    The documents are not shuffled: each block of the benchmark goes to all tasks.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    total = benchmark.agg(F.sum(size)).first()[0] or 0
    blocks = total // block_bytes + 1
    added = ["n_words", "hit_words", "items"]
    item = benchmark.schema["item_id"].dataType
    docs = docs.drop(*added)
    schema = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()),
                           T.StructField("hit_words", T.ArrayType(T.LongType())), T.StructField("items", T.ArrayType(item))])
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark(part.select("item_id", "text").toArrow(), window, run))
        first = block == 0

        def search(batches: Iterable[pa.RecordBatch], shared=shared, first=first) -> Iterator[pa.RecordBatch]:
            for batch in texts.pieces(batches, text_col):
                column = batch[text_col]
                n, places, items = _search(pa.RecordBatch.from_arrays([column], ["text"]), shared.value)
                if not first:
                    merge = lambda name, new: [list({*a, *b}) for a, b in zip(batch[name].to_pylist(), new)]
                    places, items = merge("hit_words", places), merge("items", items)
                held = [batch[name] for name in docs_columns]
                yield pa.RecordBatch.from_arrays(
                    [*held, pa.array(n, pa.int64()), pa.array(places, pa.list_(pa.int64())),
                     pa.array(items, pa.list_(item_type))], [*docs_columns, *added])

        docs_columns = [c for c in docs.columns if c not in added]
        item_type = _arrow_type(item)
        docs = docs.mapInArrow(search, schema)
        if block < blocks - 1:
            docs = stored(docs, "decontamination")
    return docs


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = find_passages(docs, read(spark, root, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
