"""Quality rules that read like ones written by hand, learned as a decision list.

Text statistics are Spark expressions.  Sequential covering learns which of them mark
rejected documents: a rule grows by the threshold that gains most on two thirds of the
labelled rows, loses conditions that don't hold on the other third, and takes what it
covers out of the rest.  Each step reads counts by threshold that Spark aggregates.  The
rules become one ordered CASE expression.

Null and empty texts have no words and all statistics 0; rows without a label are not
learned from; without labels of both kinds the list is empty and keeps everything.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.session import ensure_checkpoint_dir

_BLANKS = " \t\n\v\f\r"
#: Statistics that rules may test, by name, over the columns of ``text_statistics``.
MEASURES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated": "n_repeat_words / greatest(n_words, 1)",
    "same_lines": "n_dup_lines / greatest(n_lines, 1)",
    "distinct": "n_distinct / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "shouts": "n_shouts / greatest(n_words, 1)",
    "words": "double(n_words)",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id with counts over the whole text.

    n_words, word_chars (characters in words), n_symbols (of #*$%&|<>), n_lines and
    n_dup_lines (lines with a word; those that equal an earlier one), n_repeat_words (words
    in runs of three that occur again), n_distinct (different words), n_shouts (!!).
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim("text", F.lit(_BLANKS))
    parts = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        "text",
        _once(F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "").alias("lines"),
    )
    size = F.size("words")
    word = lambda i: F.get("words", i)
    run = lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2))
    runs = F.when(size >= 3, F.transform(F.sequence(F.lit(0), size - 3), run)).otherwise(F.array().cast("array<bigint>"))
    return parts.select("*", _once(runs).alias("runs")).select(
        "doc_id",
        size.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # Most texts repeat no run and need no more than this comparison.
        _once(F.when(F.size(F.array_distinct("runs")) == F.size("runs"), 0).otherwise(_repeat_words()).cast("long")).alias("n_repeat_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
        F.regexp_count("text", F.lit("!!")).cast("long").alias("n_shouts"),
    )


def _once(column: Column) -> Column:
    """The column, marked so that Spark computes it in place and copies it into no later expression."""
    return F.when(F.spark_partition_id() >= 0, column)


def _repeat_words() -> Column:
    """Words under runs that occur twice or more: sorted by hash, equal runs are neighbours."""
    return F.expr("""
        aggregate(
          transform(
            array(sort_array(transform(runs, (h, i) -> struct(h, i)))),
            s -> sort_array(transform(
              filter(sequence(0, size(s) - 1), j -> s[j].h = get(s, j - 1).h OR s[j].h = get(s, j + 1).h),
              j -> s[j].i))),
          0,
          (total, p) -> total + aggregate(
            transform(p, (at, k) -> least(3, coalesce(get(p, k + 1) - at, 3))), 0, (a, b) -> a + b))
    """)


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out &= condition.column()
    return out


def verdict(rules: list[Rule]) -> Column:
    """True to keep: the first rule that holds rejects."""
    out = F
    for rule in rules:
        out = out.when(holds(rule), False)
    return out.otherwise(True) if rules else F.lit(True)


def _counts(rows: DataFrame, cuts: dict[str, list[float]]) -> list[tuple[Condition, int, int]]:
    """Rejected and kept rows under each threshold condition, from one aggregate."""

    def place(name: str) -> Column:
        """How many thresholds a row's measure exceeds."""
        value = F.expr(MEASURES[name])
        return F.size(F.filter(F.array(*map(F.lit, cuts[name])), lambda threshold: threshold < value))

    places = F.array(*(F.struct(F.lit(name).alias("name"), place(name).alias("at")) for name in cuts))
    found: dict[str, list[list[int]]] = {name: [[0, 0] for _ in range(len(values) + 1)] for name, values in cuts.items()}
    for r in rows.select("bad", F.explode(places).alias("p")).groupBy("p.name", "p.at", "bad").count().collect():
        found[r["name"]][r["at"]][not r["bad"]] = r["count"]
    out = []
    for name, bins in found.items():
        all_bad, all_good = (sum(b[i] for b in bins) for i in range(2))
        bad = good = 0
        for threshold, (b, g) in zip(cuts[name], bins):
            bad, good = bad + b, good + g
            out += [(Condition(name, False, threshold), bad, good), (Condition(name, True, threshold), all_bad - bad, all_good - good)]
    return out


def learn_rules(
    labelled: DataFrame, most_rules: int = 8, most_conditions: int = 3, thresholds: int = 32, least_share: float = 0.01
) -> list[Rule]:
    """Learn from ``text_statistics`` with ``quality`` (0: reject, 1: keep).

    Stops when a rule covers under ``least_share`` of the rejected rows or rejects more
    good rows than bad ones in the third kept for pruning.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    rest = labelled.where("quality IN (0, 1)").withColumn("bad", F.col("quality") == 0)
    rest = rest.withColumn("prune", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).checkpoint()
    sizes = {r["bad"]: r["count"] for r in rest.groupBy("bad").count().collect()}
    if len(sizes) < 2:
        return []
    shares = [i / thresholds for i in range(thresholds + 1)]
    rules: list[Rule] = []
    while len(rules) < most_rules:
        # Thresholds lie halfway between quantiles of the rejected and of the kept rows.
        quantile = lambda e, bad: F.percentile_approx(F.when(F.col("bad") == bad, F.expr(e)), shares)
        row = rest.agg(*(F.concat(*(F.coalesce(quantile(e, bad), F.array()) for bad in (True, False))) for e in MEASURES.values())).first()
        levels = {name: sorted(set(values)) for name, values in zip(MEASURES, row)}
        cuts = {name: [(a + b) / 2 for a, b in zip(v, v[1:])] for name, v in levels.items() if len(v) > 1}
        if not cuts:
            break
        rule: Rule = ()
        while len(rule) < most_conditions:
            options = _counts(rest.where(~F.col("prune") & holds(rule)), cuts)
            bad, good = options[0][1] + options[1][1], options[0][2] + options[1][2]
            if not bad or not good:
                break

            def gain(option: tuple[Condition, int, int]) -> float:
                _, b, g = option
                return b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))) if b else 0.0

            best = max(options, key=gain)
            if gain(best) <= 0:
                break
            rule += (best[0],)
            if best[2] <= 0.002 * best[1]:
                break
        if not rule:
            break
        # Shorter forms of the rule on the other third: the best share of right rejections less wrong ones.
        forms = [rule[: i + 1] for i in range(len(rule))]
        row = rest.where("prune").agg(*(F.count_if(holds(f) & (F.col("bad") == b)) for f in forms for b in (True, False))).first()
        worth = [(row[2 * i] - row[2 * i + 1]) / max(1, row[2 * i] + row[2 * i + 1]) for i in range(len(forms))]
        at = max(range(len(forms)), key=lambda i: (worth[i], -i))
        if worth[at] <= 0 or row[2 * at] * 3 < least_share * sizes[True]:
            break
        rules.append(forms[at])
        rest = rest.where(~holds(forms[at])).checkpoint()
    return rules
