"""Text measures of the toxicity heuristic, as JVM-side column expressions.

Lengths and counts are in UTF-16 code units, as the job's scorer measures
them: a character beyond U+FFFF (most emoji) has length 2, and its two
surrogate halves are never upper-case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 14 keywords of the toxicity heuristic, in the scorer's order.
TOXIC_KEYWORDS = (
    "hate", "stupid", "idiot", "moron", "kill", "die", "worst", "terrible",
    "awful", "disgusting", "pathetic", "loser", "trash", "garbage",
)

SUPPLEMENTARY = r"[\x{10000}-\x{10FFFF}]"
# Characters with the Unicode Uppercase property inside the BMP (Java regex).
BMP_UPPERCASE = r"[\p{IsUppercase}&&[\x{0}-\x{FFFF}]]"


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: code points plus one per supplementary character."""
    return (F.length(text) + F.regexp_count(text, F.lit(SUPPLEMENTARY))).cast("int")


def uppercase_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(BMP_UPPERCASE)).cast("int")


def char_count(text: Column, ch: str) -> Column:
    """Occurrences of one BMP character."""
    return (F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))).cast("int")


def keyword_flags(text: Column, keywords=TOXIC_KEYWORDS) -> list[Column]:
    """One boolean per keyword: does the lower-cased text contain it."""
    lowered = F.lower(text)
    return [lowered.contains(kw) for kw in keywords]


def keyword_hits(text: Column, keywords=TOXIC_KEYWORDS) -> Column:
    """How many keywords occur as substrings, each counted once."""
    flags = keyword_flags(text, keywords)
    total = flags[0].cast("int")
    for f in flags[1:]:
        total = total + f.cast("int")
    return total
