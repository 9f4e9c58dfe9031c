"""Lexical features of structure strings.

Counts are case-sensitive and non-overlapping on the string as stored, so
they are lexical rather than chemical: ``Cl`` also counts toward carbon and
``Si`` toward sulfur. A missing string is treated as the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import char_length, col, count_literal, digit_count, distinct_chars

# Literal tokens of the token-count table, in their reporting order.
TOKENS = ["C", "c", "O", "o", "N", "n", "(", "=", "#", "[", "+", "-",
          "F", "Cl", "Br", "I", "S", "P", "*"]


def _sum(s, tokens) -> Column:
    out = count_literal(s, tokens[0])
    for t in tokens[1:]:
        out = out + count_literal(s, t)
    return out.cast("int")


def star_ratio(s) -> Column:
    """Chain-end markers per character: count of '*' / max(length, 1)."""
    return (count_literal(s, "*") / F.greatest(char_length(s), F.lit(1))).cast("double")


def full_features(s) -> list[Column]:
    """The 21 lexical features, in their fixed order."""
    s = col(s)
    return [
        char_length(s).alias("length"),
        count_literal(s, "*").alias("star_count"),
        _sum(s, ["C", "c"]).alias("carbon_count"),
        _sum(s, ["O", "o"]).alias("oxygen_count"),
        _sum(s, ["N", "n"]).alias("nitrogen_count"),
        count_literal(s, "c").alias("ring_char_count"),
        _sum(s, ["c", "n", "o"]).alias("aromatic_count"),
        count_literal(s, "(").alias("branch_count"),
        count_literal(s, "=").alias("double_bond_count"),
        count_literal(s, "#").alias("triple_bond_count"),
        digit_count(s).alias("ring_digit_count"),
        count_literal(s, "[").alias("bracket_count"),
        _sum(s, ["+", "-"]).alias("charge_count"),
        count_literal(s, "F").alias("fluorine_count"),
        count_literal(s, "Cl").alias("chlorine_count"),
        count_literal(s, "Br").alias("bromine_count"),
        count_literal(s, "I").alias("iodine_count"),
        count_literal(s, "S").alias("sulfur_count"),
        count_literal(s, "P").alias("phosphorus_count"),
        distinct_chars(s).alias("complexity_score"),
        star_ratio(s).alias("polymer_ratio"),
    ]


FULL_FEATURE_NAMES = [
    "length", "star_count", "carbon_count", "oxygen_count", "nitrogen_count",
    "ring_char_count", "aromatic_count", "branch_count", "double_bond_count",
    "triple_bond_count", "ring_digit_count", "bracket_count", "charge_count",
    "fluorine_count", "chlorine_count", "bromine_count", "iodine_count",
    "sulfur_count", "phosphorus_count", "complexity_score", "polymer_ratio",
]


def working_features(s) -> list[Column]:
    """Ten features: length, C/O/N counts, stars, rings, branches, bonds, digits, complexity."""
    s = col(s)
    return [
        char_length(s).alias("length"),
        _sum(s, ["C", "c"]).alias("carbon_count"),
        _sum(s, ["O", "o"]).alias("oxygen_count"),
        _sum(s, ["N", "n"]).alias("nitrogen_count"),
        count_literal(s, "*").alias("star_count"),
        count_literal(s, "c").alias("ring_count"),
        count_literal(s, "(").alias("branch_count"),
        count_literal(s, "=").alias("double_bond_count"),
        digit_count(s).alias("ring_digit_count"),
        distinct_chars(s).alias("complexity"),
    ]


def search_features(s) -> list[Column]:
    """The working set without the digit count, with the star ratio last."""
    cols = [c for c in working_features(s)]
    cols = cols[:8] + cols[9:]
    return cols + [star_ratio(s).alias("polymer_ratio")]


def minimal_features(s) -> list[Column]:
    """Length, upper-case C count, star count and distinct characters."""
    s = col(s)
    return [
        char_length(s).alias("length"),
        count_literal(s, "C").alias("carbon_count"),
        count_literal(s, "*").alias("star_count"),
        distinct_chars(s).alias("complexity"),
    ]


def quick_features(s) -> list[Column]:
    """Length, star count, lower-case c count and upper-case C count."""
    s = col(s)
    return [
        char_length(s).alias("smiles_length"),
        count_literal(s, "*").alias("smiles_star_count"),
        count_literal(s, "c").alias("smiles_ring_count"),
        count_literal(s, "C").alias("smiles_carbon_count"),
    ]


PRESETS = {
    "full": full_features,
    "working": working_features,
    "search": search_features,
    "minimal": minimal_features,
    "quick": quick_features,
}
