"""Judging URLs by rules and by an exact list of blocked hosts without joins.

The list is held as a cascade of Bloom filters.  The first level encodes the
listed hosts.  It also lets some others through; the second level encodes
exactly those, found by testing every host that occurs.  The third encodes the
listed hosts that the second would wrongly release, and so on until a level
lets nothing wrong through.  For every host of the corpus the answer is exact,
at a few bits for each listed host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.storage import written

#: Bits for each key of a level, and positions that each key sets.
BITS_PER_KEY, POSITIONS = 10, 4
#: Keys of the largest level that is sent to every executor (60 MB).  Hosts beyond are split over several filters.
MOST_KEYS = 50_000_000
#: Hosts of which a level lets one through by mistake, at least.
TRUE_ANSWERS = 50
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


class _Level:
    """One Bloom filter, as an array of 64-bit words."""

    def __init__(self, keys: DataFrame, seed: int):
        n = keys.count()
        self._size = n * BITS_PER_KEY // 64 + 1
        self._seed = seed
        places = keys.select(F.explode(F.array(*self._places(F.col("host")))).alias("at"))
        words = places.select(F.floor(F.col("at") / 64).cast("int").alias("word"), F.expr("shiftleft(1L, cast(at % 64 as int))").alias("bits"))
        empty = keys.sparkSession.range(self._size).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("bigint").alias("bits"))
        words = words.union(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        ordered = F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w.bits)
        self._words = written(words.agg(ordered.alias("words")))

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self._seed * POSITIONS + i), key), F.lit(self._size * 64)) for i in range(POSITIONS)]

    def has(self, key: Column) -> Column:
        """Whether the level lets the key through."""
        words, found = self._words.scalar(), F.lit(True)
        for at in self._places(key):
            found = found & (F.getbit(F.get(words, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1)
        return found


class HostFilter:
    """Exact membership in ``listed(host)`` for every host of ``universe(host)``."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        universe = universe.select("host").where("host IS NOT NULL").distinct()
        inside = written(universe.join(listed.select("host"), "host", "left_semi"))
        outside = written(universe.join(listed.select("host"), "host", "left_anti"))
        self._levels: list[_Level] = []
        while not inside.isEmpty():
            level = _Level(inside, len(self._levels))
            self._levels.append(level)
            inside, outside = written(outside.where(level.has(F.col("host")))), inside

    def has(self, host: Column) -> Column:
        """Whether the host is listed."""
        found = F.lit(False)
        for level in reversed(self._levels):
            found = level.has(host) & ~found
        return F.coalesce(found, F.lit(False))


def hosts_under(hosts: DataFrame, domains: DataFrame) -> DataFrame:
    """Each different host of ``hosts(host)`` that is one of ``domains(host)`` or a subdomain of one."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    ends = hosts.select("host").where("host IS NOT NULL").distinct().select("host", F.explode(above).alias("domain"))
    listed = domains.select(F.translate("host", _UPPER, _LOWER).alias("domain"))
    return ends.join(listed, "domain", "left_semi").select("host").distinct()


def judge_urls(pages: DataFrame, rules: list[Rule], blocked: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages(page_id, url)``.

    The longest rule that fits decides; without one, a host of
    ``blocked(host)`` is blocked and any other allowed.  A URL that is null or
    has no ``://`` has an empty host and path and is allowed.  Repeated rows
    stay; other columns are ignored.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = written(urls.select("host").distinct())
    listed = written(blocked.select("host").distinct().join(hosts, "host", "left_semi"))
    parts = max(listed.count(), hosts.count() // TRUE_ANSWERS) // MOST_KEYS + 1
    out = None
    for part in range(parts):
        # Each part of the hosts has a filter of its own, so no filter outgrows the executors.
        own = lambda df: df.where(F.pmod(F.xxhash64("host", F.lit("part")), F.lit(parts)) == part) if parts > 1 else df
        judged = _judged(own(urls), rules, HostFilter(own(listed), own(hosts)))
        out = judged if out is None else out.unionByName(judged)
    return out


def _judged(urls: DataFrame, rules: list[Rule], listed: HostFilter) -> DataFrame:
    rule, verdict = F.lit(None).cast("string"), F.when(listed.has(F.col("host")), "block").otherwise("allow")
    for r in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule = F.when(fits, r.text).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    return urls.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
