"""Battle jobs: party lists and slots, stage difficulty, unit usage and synergy effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse.operators import battles as ops
from gamepulse.plans import inputs
from gamepulse.sources.tables import read_table


def slots(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return inputs.table(spark, root, "stage_unit_log", None, columns)


def parties(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return inputs.table(spark, root, "party_composition_log", None, columns)


def party_lists_from_slots(spark: SparkSession, root: str) -> DataFrame:
    """One party row per story battle with its ordered unit list."""
    return ops.party_lists_from_slots(slots(spark, root))


def party_slots_from_lists(spark: SparkSession, root: str) -> DataFrame:
    """One row per unit slot of each party battle."""
    return ops.party_slots_from_lists(parties(spark, root))


def stage_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Per stage: battles, players, clear rate, attempts, clear time and item use."""
    return ops.stage_difficulty(inputs.table(spark, root, "stage_clear_log"))


def unit_usage(spark: SparkSession, root: str) -> DataFrame:
    """How often each unit is fielded, by how many players, and its battles' clear rate.

    Repeated rows are read as they are: a unit counts once per battle.
    """
    return ops.unit_usage(
        read_table(spark, root, "stage_unit_log"),
        ops.party_slots_from_lists(read_table(spark, root, "party_composition_log")),
        read_table(spark, root, "unit_stats"),
    )


def unit_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Which units are fielded together, how much more often than by chance, and how often they clear."""
    parties = read_table(spark, root, "party_composition_log")
    return ops.unit_pairs(read_table(spark, root, "stage_unit_log"), ops.party_slots_from_lists(parties))


def pilot_usage(spark: SparkSession, root: str) -> DataFrame:
    """How often, by how many players and how successfully each pilot is fielded, with its synergy grades."""
    return ops.pilot_usage(inputs.table(spark, root, "stage_unit_log"), read_table(spark, root, "pilot_unit_synergy"))


def pilot_synergy_effect(spark: SparkSession, root: str) -> DataFrame:
    """Clear rate of battle slots by pilot-unit synergy grade."""
    return ops.pilot_synergy_effect(
        slots(spark, root, ["battle_id", "slot_position", "unit_id", "pilot_id", "clear_yn"]),
        read_table(spark, root, "pilot_unit_synergy"),
    )


def party_synergy_clear_rate(spark: SparkSession, root: str) -> DataFrame:
    """Clear rate of party battles per synergy type and 20-stage band."""
    return ops.party_synergy_clear_rate(parties(spark, root, ["battle_id", "synergy_type", "stage_id", "clear_yn"]))


PARTY_LISTS_FROM_SLOTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM stage_unit_log)
SELECT battle_id, min(user_id) AS user_id, min(stage_id) AS stage_id,
       string_agg(CAST(unit_id AS VARCHAR), ',' ORDER BY slot_position, unit_id) AS unit_ids,
       count(*)::INTEGER AS unit_count, bool_or(clear_yn) AS clear_yn, min(event_date) AS event_date
FROM s GROUP BY 1
"""

PARTY_SLOTS_FROM_LISTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM party_composition_log),
x AS (SELECT p.*, list_filter(list_transform(string_split(unit_ids, ','), lambda v: trim(v)), lambda v: v <> '') AS l FROM p)
SELECT battle_id, CAST(i AS INTEGER) AS slot_position, CAST(l[i] AS BIGINT) AS unit_id, user_id, stage_id, synergy_type,
       clear_yn, event_date
FROM x, range(1, len(l) + 1) r(i)
"""

STAGE_DIFFICULTY_SQL = """
WITH b AS (SELECT DISTINCT * FROM stage_clear_log)
SELECT stage_id, count(*)::BIGINT AS battles, count(DISTINCT user_id)::BIGINT AS players,
       avg(CASE WHEN clear_yn THEN 1.0 ELSE 0.0 END) AS clear_rate, avg(attempt_count) AS avg_attempts,
       avg(clear_time_sec) FILTER (WHERE clear_yn AND clear_time_sec IS NOT NULL) AS avg_clear_time_sec,
       avg(CASE WHEN used_item_yn THEN 1.0 ELSE 0.0 END) AS item_use_rate
FROM b GROUP BY 1
"""

UNIT_USAGE_SQL = f"""
WITH f AS (
  SELECT DISTINCT battle_id, unit_id, user_id, clear_yn FROM stage_unit_log
  UNION
  SELECT battle_id, unit_id, user_id, clear_yn FROM ({PARTY_SLOTS_FROM_LISTS_SQL}) p)
SELECT f.unit_id, u.unit_grade, count(*)::BIGINT AS battles, count(DISTINCT user_id)::BIGINT AS players,
       avg(CASE WHEN clear_yn THEN 1.0 ELSE 0.0 END) AS clear_rate
FROM f LEFT JOIN unit_stats u ON u.unit_id = f.unit_id GROUP BY 1, 2
"""

PILOT_SYNERGY_EFFECT_SQL = """
WITH s AS (SELECT DISTINCT * FROM stage_unit_log WHERE pilot_id IS NOT NULL)
SELECT coalesce(p.synergy_grade, 'none') AS synergy_grade, count(*)::BIGINT AS slots,
       avg(CASE WHEN clear_yn THEN 1.0 ELSE 0.0 END) AS clear_rate, avg(p.bonus_rate) AS avg_bonus_rate
FROM s LEFT JOIN pilot_unit_synergy p ON p.pilot_id = s.pilot_id AND p.unit_id = s.unit_id
GROUP BY 1
"""

PARTY_SYNERGY_CLEAR_RATE_SQL = """
WITH p AS (SELECT DISTINCT * FROM party_composition_log)
SELECT synergy_type, CAST(floor((stage_id - 1) / 20) AS INTEGER) AS stage_band, count(*)::BIGINT AS battles,
       count(*) FILTER (WHERE clear_yn) / count(*) AS clear_rate
FROM p GROUP BY 1, 2
"""

UNIT_PAIRS_SQL = """
WITH f AS (
  SELECT battle_id, unit_id, clear_yn FROM stage_unit_log
  UNION
  SELECT battle_id, CAST(trim(u) AS BIGINT), clear_yn
  FROM (SELECT battle_id, clear_yn, unnest(string_split(unit_ids, ',')) AS u FROM party_composition_log)),
n AS (SELECT unit_id, count(*) AS n FROM f GROUP BY 1)
SELECT a.unit_id AS unit_a, b.unit_id AS unit_b, count(*)::BIGINT AS battles, avg(a.clear_yn::INT) AS clear_rate,
       count(*) * (SELECT count(DISTINCT battle_id) FROM f)::DOUBLE / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM f a JOIN f b ON a.battle_id = b.battle_id AND a.unit_id < b.unit_id
JOIN n x ON x.unit_id = a.unit_id JOIN n y ON y.unit_id = b.unit_id
GROUP BY 1, 2
"""

PILOT_USAGE_SQL = """
WITH s AS (SELECT DISTINCT ON (battle_id, slot_position) * FROM stage_unit_log WHERE pilot_id IS NOT NULL),
g AS (SELECT pilot_id, list(synergy_grade ORDER BY strpos('SABC', synergy_grade)) AS held
      FROM (SELECT DISTINCT pilot_id, synergy_grade FROM pilot_unit_synergy) GROUP BY 1),
u AS (SELECT s.*, (s.pilot_id, s.unit_id) IN (SELECT (pilot_id, unit_id) FROM pilot_unit_synergy) AS fits FROM s)
SELECT u.pilot_id, count(*) AS slots, count(DISTINCT user_id) AS players, avg(clear_yn::INTEGER) AS clear_rate,
       coalesce(any_value(held), []) AS synergy_grades, count(*) FILTER (fits) AS synergy_slots
FROM u LEFT JOIN g USING (pilot_id) GROUP BY 1
"""
