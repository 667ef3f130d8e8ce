"""Token ids of a corpus in seekable binary files.

Documents are dealt into ranges of ascending ids. Each range encodes its texts and writes their
ids, as little-endian 32-bit numbers, into files of independent Zstandard frames with a trailing
seek table and a checksum per frame. The index holds every document's frame and place, so a reader
decompresses only the frames of the documents that it wants.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.llm import texts
from gamepulse.llm.corpus import range_bounds, range_number, read, shuffle_partitions, stored
from gamepulse.llm.frames import FrameReader, FrameWriter
from gamepulse.llm.word_ids import WordIds
from gamepulse.session import fresh_dir

END_ID = 2
_SPACE = set(b" \t\n\v\f\r")
_LETTERS = set(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_NOT_SPACE = texts.byte_class(set(range(256)) - _SPACE)
_IS_LETTER = texts.byte_class(_LETTERS)
_IS_MARK = texts.byte_class(set(range(33, 127)) - _LETTERS - set(b"'"))
INDEX = "range_id int, id long, start long, n_tokens long, file string, frame long, at long"


class WordEncoder:
    """Encodes texts through a tokenizer that folds case, drops white space and parts letters from marks.

    Such a tokenizer gives a text the ids of its words one after another. So every distinct word
    goes through the tokenizer once, and texts are put together from the words' ids. A text that
    holds one of the tokenizer's special tokens is encoded as a whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = WordIds(lambda words: [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)], True)

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        data, offsets = texts.flat(column)
        cuts = np.zeros(len(data), bool)
        letter, mark = _IS_LETTER[data], _IS_MARK[data]
        cuts[1:] = letter[1:] & mark[:-1] | mark[1:] & letter[:-1]
        out = self.words.encode(data, *texts.find_words(data, offsets, _NOT_SPACE, cuts))
        for token in self.special:
            for row in np.flatnonzero(pc.fill_null(pc.match_substring(column, token), False).to_numpy(zero_copy_only=False)):
                out[row] = np.array(self.tokenizer.encode(column[row].as_py(), add_special_tokens=False).ids, np.uint32)
        return out


@cache
def encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per worker process, with the words that it has met so far."""
    return WordEncoder(tokenizer_file)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, write the files and return the stored index.

    ``start`` counts the ids of all documents before one, in ascending order of ids. A null or
    empty text gives ``end_id`` alone. Ids of documents are whole numbers, unique and not null.
    Other columns are not used; an empty table writes no file.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    bounds = range_bounds(rows, "id", shuffle_partitions(spark))
    dealt = rows.repartitionById(len(bounds) + 1, range_number(F.col("id"), bounds)).sortWithinPartitions("id")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        out = FrameWriter(folder, f"tokens-{part:05d}")
        for batch in texts.pieces(batches, "text"):
            found = []
            for doc, ids in zip(batch["id"].to_pylist(), encoder(tokenizer_file).encode(batch["text"])):
                record = np.append(ids, np.uint32(end_id)).astype("<u4")
                found.append((part, doc, start, len(record), *out.add(record.tobytes())))
                start += len(record)
            frame = pd.DataFrame(found, columns=[field.split()[0] for field in INDEX.split(", ")])
            yield pa.RecordBatch.from_pandas(frame.astype({"range_id": "int32"}), preserve_index=False)
        out.close()

    index = stored(dealt.mapInArrow(write, INDEX), "token-index")
    # one row per range: its number of ids gives the start of the next
    before = Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    ranges = index.groupBy("range_id").agg(F.sum("n_tokens").alias("total"))
    ranges = ranges.select("range_id", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return index.join(F.broadcast(ranges), "range_id").withColumn("start", F.col("start") + F.col("base")).drop("base")


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """The ids of the indexed documents, as stored bytes; filter the index to read a part."""
    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, rows in frame.groupby("file"):
                reader = FrameReader(folder, name)
                listed = {f.offset: f for f in reader.frames()}
                for offset, held in rows.groupby("frame"):
                    data = reader.read(listed[offset])
                    ids = [data[at : at + 4 * n] for at, n in zip(held["at"], held["n_tokens"])]
                    yield held[["id", "start"]].assign(ids=ids)

    spark = index.sparkSession
    dealt = index.repartitionById(shuffle_partitions(spark), F.col("range_id") % shuffle_partitions(spark))
    return dealt.sortWithinPartitions("range_id", "start").mapInPandas(cut, "id long, start long, ids binary")


def tokenized_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize all documents into files, read these back and report each document's span and checksum."""
    folder = fresh_dir(spark, "tokens")
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    read_back = read_tokens(write_tokens(read(spark, root, "documents"), folder, path), folder)
    return read_back.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                            F.crc32("ids").alias("ids_crc32"))
