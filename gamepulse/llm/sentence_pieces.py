"""SentencePiece encoding and decoding with a shared-prefix Viterbi search.

A text is cut into words wherever two characters meet that no piece holds side by side, such as a
letter and the space mark after it. The distinct words of a batch are sorted, which is the depth-first order of their trie, and the search
keeps its forward states for the prefix that a word shares with the one before.

The vocabulary is one of merges: the right pieces are those that merging by rank leaves. Of all
ways to cut a prefix just one has neighbours that merging would leave apart, so the forward state
of a prefix is the last piece of that cut, in place of a sum of scores.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gamepulse.llm import texts
from gamepulse.llm.corpus import read
from gamepulse.llm.word_ids import WordIds

MARK = "▁"
#: Pairs of neighbouring pieces remembered by a worker process.
KNOWN_PAIRS = 1 << 17
#: Words remembered by a worker process, beside the pairs.
KNOWN_WORDS = 1 << 18
_ANY = texts.byte_class(range(256))


class Pieces:
    """The pieces of a SentencePiece model file of the merge (BPE) kind with byte fallback."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in every]
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {names[i]: i for i in plain}
        self.ranks = {names[i]: -model.get_score(i) for i in plain}  # the least merges first
        self.bytes = {int(names[i][3:5], 16): i for i in every if model.is_byte(i)}
        self.longest = max(map(len, self.ids))
        self.matches = ahocorasick.Automaton()  # finds the pieces that end at each character, longest first
        for piece in self.ids:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        # ASCII neighbours that no piece holds side by side: nothing merges across, so words end there
        self.never = np.zeros((256, 256), bool)
        self.never[:128, :128] = True
        for piece in self.ids:
            for a, b in zip(spelled := piece.replace(MARK, " "), spelled[1:]):
                if a.isascii() and b.isascii():
                    self.never[ord(a), ord(b)] = False
        self.spelled = [b""] * len(names)
        for piece, i in self.ids.items():
            self.spelled[i] = piece.replace(MARK, " ").encode()
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])
        self.sizes = np.array([len(x) for x in self.spelled])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(self.spelled), np.uint8)
        self.words = WordIds(self.encode_words, False, KNOWN_WORDS)
        self.edges = lru_cache(1 << 16)(self._edges)
        self.apart = lru_cache(KNOWN_PAIRS)(self._apart)

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """What merging makes of the piece's characters: the first part and the last part, from a
        character to the whole, each with the rank at which it arose. None if the whole never arises."""
        parts, since = list(piece), [-np.inf] * len(piece)
        first, last = [(parts[0], -np.inf)], [(parts[-1], -np.inf)]
        while len(parts) > 1:
            joined = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best == np.inf:
                return None
            i = joined.index(best)
            parts[i : i + 2], since[i : i + 2] = [parts[i] + parts[i + 1]], [max(best, since[i], since[i + 1])]
            if i == 0:
                first.append((parts[0], since[0]))
            if i == len(parts) - 1:
                last.append((parts[-1], since[-1]))
        return first, last

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both gives just these two pieces; ``left`` may be empty.

        Only the parts that touch can merge across, so these are followed as they grow.
        """
        edges = self.edges(right)
        if edges is None or not left:
            return edges is not None
        before, after, i, j = self.edges(left)[1], edges[0], 0, 0
        while True:
            across = self.ranks.get(before[i][0] + after[j][0], np.inf)
            grows_left = before[i + 1][1] if i + 1 < len(before) else np.inf
            grows_right = after[j + 1][1] if j + 1 < len(after) else np.inf
            if across < grows_left and across <= grows_right and across < np.inf:  # of equals, the left one merges first
                return False
            if grows_left == grows_right == np.inf:
                return True
            if grows_left <= grows_right:
                i += 1
            else:
                j += 1

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of distinct words, found in the order of their trie."""
        out: list[list[int]] = [[]] * len(words)
        marked = [word.replace(" ", MARK) for word in words]
        before, last = "", [""]  # last[i]: the last piece of the first i characters
        for k in sorted(range(len(words)), key=marked.__getitem__):
            word = marked[k]
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1 :]
            for at, piece in self.matches.iter(word, max(0, shared + 1 - self.longest)):
                if at + 1 < len(last):
                    continue  # settled before, or by a longer piece
                last += word[len(last) - 1 : at]  # characters outside the vocabulary
                if self.apart(last[at + 1 - len(piece)], piece):
                    last.append(piece)
            last += word[len(last) - 1 :]
            found, end = [], len(word)
            while end:
                piece = last[end]
                found.append(piece)
                end -= len(piece)
            out[k] = [i for piece in reversed(found) for i in self._ids(piece)]
            before = word
        return out

    def _ids(self, piece: str) -> list[int]:
        known = self.ids.get(piece)
        return [self.bytes[b] for b in piece.encode()] if known is None else [known]

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        column = pc.fill_null(column, "")
        led = pc.if_else(pc.equal(column, ""), column, pc.binary_join_element_wise(" ", column, ""))
        data, offsets = texts.flat(led)
        cuts = np.zeros(len(data), bool)
        cuts[1:] = self.never[data[:-1], data[1:]]
        return self.words.encode(data, *texts.find_words(data, offsets, _ANY, cuts))

    def decode(self, column: pa.Array) -> list[str]:
        """The text of each list of ids; null gives an empty one."""
        ids = column.flatten().to_numpy()
        sizes = self.sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = self.letters[np.repeat(self.begins[ids] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        rows = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        cuts = ends[np.concatenate([[0], np.cumsum(rows)])].tolist()
        return [data[a:b].decode("utf-8", "replace")[1:] for a, b in zip(cuts, cuts[1:])]


@cache
def pieces_of(model_file: str) -> Pieces:
    """One vocabulary per worker process, with the words that it has met so far."""
    return Pieces(model_file)


def encode(docs: DataFrame, model_file: str, text_col: str = "text", decoded: str | None = None) -> DataFrame:
    """Replace the text column by ``ids``, the piece ids of the whole text.

    A null or empty text has no ids. Characters outside the vocabulary become byte pieces. A
    column named ``ids`` is replaced; all others are kept. With ``decoded``, a column of that name
    holds the text that the ids decode to, spelled out in the same pass.
    """
    kept = [c for c in docs.columns if c not in (text_col, "ids", decoded)]
    added = ["ids"] if decoded is None else ["ids", decoded]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.pieces(batches, text_col):
            found = pieces_of(model_file).encode(batch[text_col])
            ends = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
            flat = np.concatenate(found).astype(np.int32)
            new = [pa.ListArray.from_arrays(ends, flat)]
            if decoded is not None:
                new.append(pa.array(pieces_of(model_file).decode(new[0]), pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *new], [*kept, *added])

    kinds = [T.ArrayType(T.IntegerType()), T.StringType()]
    schema = T.StructType([*(docs.schema[c] for c in kept), *(T.StructField(*x) for x in zip(added, kinds))])
    return docs.select(*kept, text_col).mapInArrow(run, schema)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, spelled out from ``ids``; null ids give an empty text.

    The text is the one that was encoded, but that a literal U+2581 comes back as a space.
    """
    kept = [c for c in encoded.columns if c != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model_file)
        for whole in batches:
            for at in range(0, whole.num_rows, 100):
                batch = whole.slice(at, 100)
                spelled = pa.array(pieces.decode(batch["ids"]), pa.string())
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), spelled], [*kept, "text"])

    schema = T.StructType([*(encoded.schema[c] for c in kept), T.StructField("text", T.StringType())])
    return encoded.select(*kept).mapInArrow(run, schema)


def piece_model(model_file: str | None = None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of every document and the text that they decode to."""
    return encode(read(spark, root, "documents").select("doc_id", "text"), piece_model(model_file), decoded="text")
