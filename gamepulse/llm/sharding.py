"""Training shards that all hold the corpus mixture: proportional stratified interleaving.

Every source is shuffled by a seeded hash. A document's fractional rank, its place among the
documents of its source divided by their number, spreads each source evenly over one common
order. That order is cut into shards of equal row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.ranking import exact_rank, hash_bucket, seeded_hash
from gamepulse.llm.corpus import read, small_side, stored

SHARDS = 8
#: Ranks are found in this many ranges at once, so a source of any size is shared by many tasks.
RANGE_BITS = 12


def interleave(docs: DataFrame, shards: int = SHARDS, seed: int = 42, id_col: str = "doc_id",
               source_col: str = "source") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the gapless place in it from 0.

    Row counts of shards differ by one at most, those of each source by less than twice the number
    of sources, however large it is.
    Null is a source like any other. Ids should be unique; equal ids take their places in any
    order. Columns named ``shard`` or ``slot`` are replaced; all others are kept, so select the
    needed ones first. An empty table gives no rows.
    """
    docs = docs.drop("shard", "slot")
    # a row travels as one value, so its columns may have any names
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), F.col(source_col).alias("_source"))
    sizes = stored(rows.groupBy(F.col("_source").alias("_of")).agg(F.count("*").alias("_size")), "source-sizes")
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    mixed = rows.withColumn("_draw", seeded_hash(seed, "_id"))
    ranked = exact_rank(mixed, ["_source"], hash_bucket("_draw", RANGE_BITS), ["_draw", "_id"], "_rank")
    spread = ranked.join(small_side(sizes), F.col("_source").eqNullSafe(F.col("_of")))
    spread = spread.withColumn("_share", (F.col("_rank") - 0.5) / F.col("_size"))
    placed = exact_rank(spread, [], F.floor(F.col("_share") * (1 << RANGE_BITS)), ["_share", "_draw", "_id"], "_place")
    place = F.col("_place") - 1
    shard = F.expr(f"((_place - 1) * {shards}) div {max(total, 1)}")
    begin = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    cut = placed.withColumn("shard", shard.cast("int")).withColumn("slot", (place - begin).cast("long"))
    return cut.select("_row.*", "shard", "slot")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                   F.lit(None).cast("int").alias("grown_shard"), "source")
