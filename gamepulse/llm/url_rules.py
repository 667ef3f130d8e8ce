"""Allow and block lists for urls, applied by a sort-merge range join.

A host is written with its labels reversed (``com.example.www.``). The host of a rule and all its
subdomains then form one interval of keys, and intervals of different rules are nested or apart.
Urls and rules are dealt into ranges of that order; a sweep over a sorted range keeps a stack of
the rules whose interval is open and so meets every url once, whatever the number of rules.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.corpus import read, shuffle_partitions

#: (host, path, verdict)
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
SAMPLED_PER_RANGE = 64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FIRST, _LAST = -(1 << 63), "\U0010ffff"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host after the first ``://`` and the path up to a query or fragment."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _range_bounds(urls: DataFrame, ranges: int) -> list[tuple[str, int]]:
    """Keys that cut the urls into ranges of about equal size.

    They come from a uniform sample of fixed size per range: the rows with the least hashes.
    A second, hashed part of the key lets a bound fall inside one very frequent host.
    """
    draw = F.xxhash64(F.lit("sample"), "id", "_key")
    rows = urls.select("_key", "_spread").orderBy(draw).limit(SAMPLED_PER_RANGE * ranges).collect()
    keys = sorted((r["_key"], r["_spread"]) for r in rows)
    return [keys[i * len(keys) // ranges] for i in range(1, ranges)] if keys else []


def _sweep(frames: Iterable[pd.DataFrame], default: str) -> Iterator[pd.DataFrame]:
    """Match the sorted rows of one or more ranges; only rules have a verdict."""
    stack: list[tuple[str, str, dict[str, str], list[int]]] = []  # key, host, verdicts by path, path lengths
    current = None
    for frame in frames:
        found = []
        for row in frame.itertuples(index=False):
            if row.range_id != current:
                stack, current = [], row.range_id
            while stack and not row.key.startswith(stack[-1][0]):
                stack.pop()
            if row.verdict is not None:
                if not stack or stack[-1][0] != row.key:
                    stack.append((row.key, row.host, {}, []))
                _, _, verdicts, lengths = stack[-1]
                verdicts[row.path] = max(row.verdict, verdicts.get(row.path, ""))
                if len(row.path) not in lengths:
                    lengths.append(len(row.path))
                    lengths.sort(reverse=True)
                continue
            rule, verdict = None, default
            for _, host, verdicts, lengths in reversed(stack):
                path = next((p for n in lengths if len(p := row.path[:n]) == n and p in verdicts), None)
                if path is not None:
                    rule, verdict = host + path, verdicts[path]
                    break
            found.append((row.id, row.host, row.path, rule, verdict))
        yield pd.DataFrame(found, columns=["id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: id, host, path, the rule that decides and its verdict.

    ``rules`` has host, path and verdict. A rule fits its host and every subdomain if the url's
    path starts with the rule's. The longest host wins, then the longest path; of equal rules with
    different verdicts, ``block`` wins. Without a fitting rule the verdict is ``default``. A null
    url, or one without ``://``, has an empty host and path and fits no rule. Rules with a null or
    empty host or a null path or verdict are ignored. Other columns of either table are not used.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_col))
    # ids travel as text: next to rules, which have none, pandas would turn large numbers into doubles
    urls = pages.select(F.col(id_col).cast("string").alias("id"), host.alias("host"), path.alias("path"),
                        F.xxhash64(F.col(id_col), F.col(url_col)).alias("_spread"))
    urls = urls.withColumn("_key", _key(F.col("host")))
    rules = rules.where("host <> '' and path is not null and verdict is not null")
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
    rules = rules.withColumn("_key", _key(F.col("host")))

    bounds = _range_bounds(urls, shuffle_partitions(spark))

    @F.pandas_udf("int")
    def url_range(key: pd.Series, spread: pd.Series) -> pd.Series:
        return pd.Series([bisect_left(bounds, (k, s)) for k, s in zip(key, spread)])

    @F.pandas_udf("array<int>")
    def rule_ranges(key: pd.Series) -> pd.Series:
        return pd.Series([list(range(bisect_left(bounds, (k, _FIRST)), bisect_left(bounds, (k + _LAST, 0)) + 1))
                          for k in key])

    columns = ["range_id", F.col("_key").alias("key"), "id", "host", "path", "verdict"]
    both = urls.withColumns({"range_id": url_range("_key", "_spread"), "verdict": F.lit(None).cast("string")})
    opened = rules.withColumns({"range_id": F.explode(rule_ranges("_key")), "id": F.lit(None).cast("string")})
    dealt = both.select(*columns).unionByName(opened.select(*columns)).repartitionById(len(bounds) + 1, F.col("range_id"))
    # at equal keys, rules (with a verdict) come first
    ordered = dealt.sortWithinPartitions("range_id", "key", F.col("verdict").isNull(), "path")
    out = ordered.mapInPandas(lambda frames: _sweep(frames, default),
                              "id string, host string, path string, rule string, verdict string")
    return out.withColumn("id", F.col("id").cast(pages.schema[id_col].dataType)).withColumnRenamed("id", id_col)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the standing rules on every page of the crawl."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, root, "pages"), rules)
