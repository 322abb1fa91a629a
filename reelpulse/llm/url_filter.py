"""Judge addresses by rules on hosts and paths, and by a list of blocked hosts.

A Bloom filter cascade holds the list.  Its first level encodes the listed keys.  Of the
other keys of the corpus, some pass by chance; the second level encodes these, the third the
listed keys that pass the second by chance, and so on until none is left.  Since every key
of the corpus has been tried, a look at the levels tells exactly whether it is listed,
without a join.  A level is built by Spark aggregates and is a single value, which queries
read once, so judging is one projection over the addresses.

Null addresses and ones without ``://`` have an empty host and path; repeated rows are
judged alike; an empty list blocks nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.session import ensure_checkpoint_dir

#: Bits in a byte of a filter.  Seven, so that each byte is an ASCII character, which Spark can read as a number.
BITS = 7
#: A longer list than fits these bytes is joined.
MOST_BYTES = 64 << 20
_UPPER, _LOWER = (bytes(range(ord(first), ord(first) + 26)).decode() for first in "Aa")


def host(url: str) -> Column:
    """What lies between the first ``://`` and the next slash, question mark or hash, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: str) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(rules: list[str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null.

    A rule is a host and the start of a path, such as ``example.org/en/``; it fits the host's subdomains too.
    """
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, start = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit("." + site)) & F.startswith("path", F.lit(slash + start))
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


class Level:
    """One Bloom filter: which of ``size`` bits are set by ``hashes`` places of each key."""

    def __init__(self, number: int, keys: DataFrame, count: int, hashes: int):
        self.number, self.hashes = number, hashes
        self.size = BITS * math.ceil(count * hashes / math.log(2) / BITS)
        places = keys.select(F.explode(F.array(*self._places())).alias("p")).select(F.expr(f"p div {BITS}").alias("at"), (F.col("p") % BITS).cast("int").alias("bit"))
        empty = keys.sparkSession.range(self.size // BITS).select(F.col("id").alias("at"), F.lit(0).alias("bits"))
        bits = places.select("at", F.expr("shiftleft(1, bit)").alias("bits")).union(empty).groupBy("at").agg(F.bit_or("bits").alias("bits"))
        ordered = F.transform(F.sort_array(F.collect_list(F.struct("at", "bits"))), lambda b: F.chr(b["bits"].cast("long")))
        self.bits = bits.agg(F.array_join(ordered, "").cast("binary").alias("bits")).checkpoint()

    def _places(self) -> list[Column]:
        return [F.pmod(F.xxhash64("key", F.lit(self.number), F.lit(i)), F.lit(self.size)) for i in range(self.hashes)]

    def passes(self) -> Column:
        """Whether all bits of ``key`` are set."""
        out = F.lit(True)
        for place in self._places():
            byte = F.ascii(F.substring(self.bits.scalar(), (F.floor(place / BITS) + 1).cast("int"), F.lit(1)).cast("string"))
            out &= F.getbit(byte, (place % BITS).cast("int")) == 1
        return out


def cascade(listed: DataFrame, others: DataFrame) -> list[Level]:
    """Filters that tell the distinct keys ``listed`` from ``others``, which share none; both have a column ``key``."""
    ensure_checkpoint_dir(listed.sparkSession)
    inside, outside = listed.checkpoint(), others.checkpoint()
    count, rest = inside.count(), outside.count()
    levels: list[Level] = []
    while count:
        # The first level lets through about as many other keys as there are listed ones, later ones a quarter.
        hashes = 2 if levels else max(1, round(math.log2(max(2, rest / count))))
        levels.append(Level(len(levels), inside, count, hashes))
        inside, outside = outside.where(levels[-1].passes()).checkpoint(), inside
        count = inside.count()
    return levels


def is_listed(levels: list[Level]) -> Column:
    """Whether ``key``, one of those that the cascade was built over, is listed."""
    out = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        out = F.when(~level.passes(), level.number % 2 == 1).otherwise(out)
    return out


def marked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with ``listed``: whether their ``key`` is listed in ``keys``, which has key and listed once for each."""
    listed, others = (keys.where(c).select("key") for c in (F.col("listed"), ~F.col("listed")))
    # All levels together take about two bytes for each listed key and more where few of many are listed.
    if 4 * listed.count() > MOST_BYTES:
        return rows.join(keys, "key")
    return rows.withColumn("listed", is_listed(cascade(listed, others)))


def judge(pages: DataFrame, allow: list[str], block: list[str]) -> DataFrame:
    """Addresses in ``url`` with host, path, rule and verdict (allow or block).

    The longest rule that fits decides.  Where none fits, the host does: it is blocked if
    rules block more of its pages than they allow.  Columns of these names are replaced.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    ruled = pages.withColumns({"host": host("url"), "path": path("url")}).withColumn("rule", rule_of([*allow, *block]))
    blocked, allowed = F.count_if(F.col("rule").isin(block)), F.count_if(F.col("rule").isin(allow))
    hosts = ruled.groupBy(F.col("host").alias("key")).agg((blocked > allowed).alias("listed")).checkpoint()
    verdict = F.when(F.col("rule").isin(block) | (F.col("rule").isNull() & F.col("listed")), "block").otherwise("allow")
    return marked(ruled.withColumn("key", F.col("host")), hosts).withColumn("verdict", verdict).drop("key", "listed")
