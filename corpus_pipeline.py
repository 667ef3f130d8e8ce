"""From raw documents to token ids: language, near duplicates, benchmark passages, encoding.

Each stage takes ``(spark, docs, sf_dir)`` and works on everything that the one before kept; what it
returns is written as Parquet and read again. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import decontamination, languages, near_duplicates, sentence_pieces
from gamepulse.llm.corpus import read, small_side, stored

#: Least probability of the predicted language.
SURE = 0.5
#: Texts without a label may fit a language worse than all but this share of its labelled texts, by
#: so much mean log-probability: other subjects cost about one, other languages mostly two or more.
LOW_FIT, FIT_MARGIN = 0.001, 1.5

#: Benchmark items of fewer words, such as bare answers, turn up by chance in clean documents.
TELLING_WORDS = 5


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and the others in one, so that no name clashes with an operator's."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_packed"), *rest).alias("_rest"))


def _unpacked(found: DataFrame, columns: list[str], *used: str) -> DataFrame:
    return found.select(*(F.col(c) if c in used else F.col(f"_rest.`{c}`") for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is surely in one of the labelled languages.

    Null texts and texts without letters go, and so do texts that fit the likeliest language badly,
    unless their own label names it.
    """
    model = languages.learn(docs)
    found = stored(languages.predict(_packed(docs, "text", "lang"), model, with_fit=True), "predicted-languages")
    fits = F.col("lang").eqNullSafe(F.col("lang_pred"))
    for lang, low in languages.low_fits(found, LOW_FIT).items():
        fits |= (F.col("lang_pred") == lang) & (F.col("fit") >= low - FIT_MARGIN)
    sure = (F.col("lang_pred") != languages.UNDETERMINED) & (F.col("score") >= SURE)
    return _unpacked(found.where(sure & fits), docs.columns, "text", "lang")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows count as documents of their own, whether ids are null or repeated: null ids come last, and
    of equal ids any one row stays.
    """
    rows = stored(_packed(docs, "doc_id", "text").withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates.find_groups(rows, id_col="_row").select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    kept = stored(first.select("_row"), "kept-documents")
    return _unpacked(rows.join(small_side(kept), "_row", "left_semi"), docs.columns, "doc_id", "text")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark item.

    An item of fewer than ``TELLING_WORDS`` words only tells if such items make up at least half of
    the document's words.
    """
    items = read(spark, sf_dir, "benchmark")
    n_words = F.size(F.regexp_extract_all("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"), F.lit(0)))
    found = decontamination.find_passages(_packed(docs, "text"), items.where(n_words >= TELLING_WORDS)).where(F.size("hit_words") == 0)
    short = items.where((n_words > 0) & (n_words < TELLING_WORDS))
    if not short.isEmpty():
        found = decontamination.find_passages(found, short).where("n_words = 0 or 2 * size(hit_words) < n_words")
    return _unpacked(found, docs.columns, "text")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the piece ids of their text in its place."""
    return sentence_pieces.encode(docs, sentence_pieces.piece_model())


STAGES = [
    ("known language", known_language),
    ("one of each group", one_of_each_group),
    ("without benchmarks", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
