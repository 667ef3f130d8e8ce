"""Stage battles: party lists and slots, stage difficulty, unit usage and synergy effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.expr import count_true
from gamepulse.session import materialize


def party_lists_from_slots(slots: DataFrame) -> DataFrame:
    """One row per battle with its unit ids in slot order (then unit id), comma-joined.

    A battle has at most a handful of slots, so collecting them per battle is bounded.
    """
    per_battle = slots.groupBy("battle_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("stage_id").alias("stage_id"),
        F.sort_array(F.collect_list(F.struct("slot_position", "unit_id"))).alias("s"),
        F.count(F.lit(1)).cast("int").alias("unit_count"),
        F.max("clear_yn").alias("clear_yn"),
        F.min("event_date").alias("event_date"),
    )
    return per_battle.select(
        "battle_id", "user_id", "stage_id",
        F.array_join(F.transform("s", lambda x: x["unit_id"].cast("string")), ",").alias("unit_ids"),
        "unit_count", "clear_yn", "event_date",
    )


def party_slots_from_lists(parties: DataFrame) -> DataFrame:
    """One row per battle and listed unit: pieces trimmed, empty pieces dropped, positions from 1."""
    pieces = F.filter(F.transform(F.split("unit_ids", ","), lambda p: F.trim(p)), lambda p: p != "")
    return parties.select(
        "battle_id", F.posexplode(pieces).alias("pos", "piece"), "user_id", "stage_id", "synergy_type", "clear_yn", "event_date"
    ).select(
        "battle_id",
        (F.col("pos") + 1).cast("int").alias("slot_position"),
        F.col("piece").cast("long").alias("unit_id"),
        "user_id", "stage_id", "synergy_type", "clear_yn", "event_date",
    )


def stage_difficulty(battles: DataFrame) -> DataFrame:
    """Per stage: battles, players, clear rate, mean attempts, mean clear time, item-use rate."""
    cleared_time = F.when(F.col("clear_yn") & F.col("clear_time_sec").isNotNull(), F.col("clear_time_sec"))
    return battles.groupBy("stage_id").agg(
        F.count(F.lit(1)).alias("battles"),
        F.countDistinct("user_id").alias("players"),
        F.avg(F.col("clear_yn").cast("double")).alias("clear_rate"),
        F.avg("attempt_count").alias("avg_attempts"),
        F.avg(cleared_time).alias("avg_clear_time_sec"),
        F.avg(F.col("used_item_yn").cast("double")).alias("item_use_rate"),
    )


def unit_usage(slots: DataFrame, party_slots: DataFrame, units: DataFrame) -> DataFrame:
    """How often each unit is fielded, by how many players, and the clear rate of its battles."""
    cols = ["battle_id", "unit_id", "user_id", "clear_yn"]
    fielded = slots.select(*cols).unionByName(party_slots.select(*cols)).dropDuplicates(["battle_id", "unit_id"])
    per_unit = fielded.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("battles"),
        F.countDistinct("user_id").alias("players"),
        F.avg(F.col("clear_yn").cast("double")).alias("clear_rate"),
    )
    return per_unit.join(units.select("unit_id", "unit_grade"), "unit_id", "left").select(
        "unit_id", "unit_grade", "battles", "players", "clear_rate"
    )


def pilot_synergy_effect(slots: DataFrame, synergy: DataFrame) -> DataFrame:
    """Clear rate of battle slots by the synergy grade of their pilot and unit pair."""
    pairs = synergy.select("pilot_id", "unit_id", "synergy_grade", "bonus_rate")
    s = slots.where(F.col("pilot_id").isNotNull()).join(pairs, ["pilot_id", "unit_id"], "left")
    return s.groupBy(F.coalesce("synergy_grade", F.lit("none")).alias("synergy_grade")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.avg(F.col("clear_yn").cast("double")).alias("clear_rate"),
        F.avg("bonus_rate").alias("avg_bonus_rate"),
    )


def party_synergy_clear_rate(parties: DataFrame, band_size: int = 20) -> DataFrame:
    """Clear rate of party battles per synergy type and band of ``band_size`` stages."""
    band = F.floor((F.col("stage_id") - 1) / F.lit(band_size)).cast("int")
    return parties.groupBy("synergy_type", band.alias("stage_band")).agg(
        F.count(F.lit(1)).alias("battles"),
        (count_true("clear_yn") / F.count(F.lit(1))).alias("clear_rate"),
    )


def unit_pairs(slots: DataFrame, party_slots: DataFrame) -> DataFrame:
    """Per pair of units: battles that fielded both, their clear rate, and the lift against chance.

    The pairs are formed inside each battle, which has a handful of units, and counted where they arise,
    so what is moved is a row per battle and then one per pair. A unit paired with itself counts the
    battles that fielded it, and the pair without units counts all battles.
    """
    columns = ["battle_id", "unit_id", "clear_yn"]
    fielded = slots.select(*columns).unionByName(party_slots.select(*columns)).where(F.col("unit_id").isNotNull())
    teams = fielded.groupBy("battle_id").agg(F.sort_array(F.collect_set("unit_id")).alias("units"), F.max("clear_yn").alias("clear_yn"))
    pairs = F.expr("""concat(array(named_struct('a', cast(null as bigint), 'b', cast(null as bigint))),
        flatten(transform(units, (a, i) -> transform(slice(units, i + 1, size(units)), b -> named_struct('a', a, 'b', b)))))""")
    counted = teams.select(F.explode(pairs).alias("pair"), "clear_yn").groupBy("pair.a", "pair.b").agg(
        F.count("*").alias("battles"), F.avg(F.col("clear_yn").cast("double")).alias("clear_rate"))
    counted = materialize(counted)
    alone = counted.where("a = b")
    total = counted.where("a is null").select("battles").scalar()
    return (
        counted.where("a < b")
        .join(alone.select("a", F.col("battles").cast("double").alias("of_a")), "a")
        .join(alone.select("b", F.col("battles").cast("double").alias("of_b")), "b")
        .select(F.col("a").alias("unit_a"), F.col("b").alias("unit_b"), "battles", "clear_rate",
                (F.col("battles") * total / (F.col("of_a") * F.col("of_b"))).alias("lift"))
    )


def pilot_usage(slots: DataFrame, synergy: DataFrame) -> DataFrame:
    """Per pilot: slots fielded, players, clear rate, the grades it can reach and slots with a matching unit.

    Slots are counted per pilot and player first, so a pilot that everybody fields is no hot group.
    """
    pairs = synergy.select("pilot_id", "unit_id").distinct().withColumn("matching", F.lit(1))
    grades = synergy.groupBy("pilot_id").agg(F.collect_set("synergy_grade").alias("held"))  # at most four
    per_player = slots.where("pilot_id is not null").join(pairs, ["pilot_id", "unit_id"], "left").groupBy("pilot_id", "user_id").agg(
        F.count("*").alias("slots"), F.count_if("clear_yn").alias("clears"), F.count("matching").alias("synergy_slots"))
    totals = per_player.groupBy("pilot_id").agg(
        F.sum("slots").alias("slots"), F.count("*").alias("players"), F.sum("clears").alias("clears"), F.sum("synergy_slots").alias("synergy_slots"))
    order = F.array(*map(F.lit, "SABC"))
    held = F.coalesce("held", F.array().cast("array<string>"))
    return totals.join(grades, "pilot_id", "left").select(
        "pilot_id", "slots", "players", (F.col("clears") / F.col("slots")).alias("clear_rate"),
        F.array_intersect(order, held).alias("synergy_grades"), "synergy_slots")
