"""The rules a cleaned line must meet before it may enter the star.

The star's constraints (not-null columns, the earliest ceremony year, text
length limits and one award per winner, category and year) are declared once
in :class:`LineRules`. Spark's catalog does not enforce them, so loads check
them here, before anything is written.

Duplicates keep the line with the lowest ``src_row``. That choice is an
aggregation (``min_by`` per business key) rather than a window, so a key
repeated millions of times is reduced map-side instead of landing in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import trimmed_length

MISSING_REQUIRED = "missing_required"
YEAR_BEFORE_MIN = "year_before_1927"
TOO_LONG = "too_long"
DUPLICATE_KEY = "duplicate_key"
ALREADY_STORED = "already_stored"

# Reasons in the order they are tested.
REASONS = (MISSING_REQUIRED, YEAR_BEFORE_MIN, TOO_LONG, DUPLICATE_KEY)


@dataclass(frozen=True)
class LineRules:
    required: tuple[str, ...]
    year_column: str
    min_year: int
    max_lengths: dict[str, int] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    order: str = "src_row"

    def missing_required(self) -> Column:
        out = F.lit(False)
        for c in self.required:
            out = out | F.col(c).isNull()
        return out

    def year_too_early(self) -> Column:
        return F.coalesce(F.col(self.year_column) < self.min_year, F.lit(False))

    def too_long(self) -> Column:
        out = F.lit(False)
        for c, n in self.max_lengths.items():
            out = out | F.coalesce(trimmed_length(c) > n, F.lit(False))
        return out

    def first_broken(self) -> Column:
        """The first row rule a line breaks, or NULL when it passes them all."""
        return (F.when(self.missing_required(), F.lit(MISSING_REQUIRED))
                .when(self.year_too_early(), F.lit(YEAR_BEFORE_MIN))
                .when(self.too_long(), F.lit(TOO_LONG)))


# The award star's rules, stated on the columns of a cleaned line.
AWARD_LINE_RULES = LineRules(
    required=("name", "race_ethnicity", "year_edition", "category", "movie"),
    year_column="year_edition",
    min_year=1927,
    max_lengths={"name": 150, "birthplace": 200, "race_ethnicity": 50, "religion": 100,
                 "sexual_orientation": 50, "category": 100, "movie": 255},
    key=("name", "category", "year_edition"),
)


def passing_lines(clean: DataFrame, rules: LineRules = AWARD_LINE_RULES) -> DataFrame:
    """Lines that break no row rule; duplicates still included."""
    return clean.where(rules.first_broken().isNull())


def first_per_key(df: DataFrame, key, order: str = "src_row") -> DataFrame:
    """The whole row with the lowest ``order`` per ``key``, NULLs in it kept.

    The key's own columns come from the group, so that no text is sorted and shuffled twice.
    """
    rest = [c for c in df.columns if c not in key]
    firsts = df.groupBy(*key).agg(F.min_by(F.struct(*rest), F.col(order)).alias("_first"))
    return firsts.select(*[F.col(c) if c in key else F.col("_first")[c].alias(c) for c in df.columns])


def valid_lines(clean: DataFrame, rules: LineRules = AWARD_LINE_RULES) -> DataFrame:
    """Lines that meet every rule, one per business key: the lowest ``src_row`` wins."""
    return first_per_key(passing_lines(clean, rules), rules.key, rules.order)


def line_status(clean: DataFrame, rules: LineRules = AWARD_LINE_RULES,
                valid: DataFrame | None = None) -> DataFrame:
    """Every line with ``reason``: NULL when it is loaded, else the first rule it breaks."""
    valid = valid if valid is not None else valid_lines(clean, rules)
    kept = valid.select(F.col(rules.order).alias("_kept"))
    tagged = clean.withColumn("_rule", rules.first_broken())
    joined = tagged.join(kept, tagged[rules.order] == kept["_kept"], "left")
    reason = (F.when(F.col("_rule").isNotNull(), F.col("_rule"))
              .when(F.col("_kept").isNull(), F.lit(DUPLICATE_KEY)))
    return joined.withColumn("reason", reason).drop("_rule", "_kept")


def quarantine_lines(clean: DataFrame, rules: LineRules = AWARD_LINE_RULES,
                     valid: DataFrame | None = None) -> DataFrame:
    """(src_row, reason) for every line the load leaves out."""
    status = line_status(clean.select(rules.order, *_rule_columns(rules)), rules, valid)
    return status.where(F.col("reason").isNotNull()).select(rules.order, "reason")


def _rule_columns(rules: LineRules) -> list[str]:
    cols = list(dict.fromkeys(rules.required + (rules.year_column,) + tuple(rules.max_lengths) + rules.key))
    return cols
