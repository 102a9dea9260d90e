"""Merging what a star stores several times under different spellings.

The star identifies people, films and categories by their exact text, so a name in capitals or with a doubled space
starts a second career. Texts are variants if they agree in :func:`~starlens.functions.columns.name_normal_form`.
Merging keeps the row with the lowest id, so ids that other systems hold stay valid where they can, and
rewrites the dimensions and the fact together, as one new generation of the store: readers see all of it or nothing.

Only the ids that go travel to the awards. They are few next to the dimension, so the join is cheap, and no award
is lost: an id without a new one keeps its own.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import name_normal_form
from starlens.operators.joins import star_join
from starlens.plans.loading import LoadRejected, Star, pin_planned
from starlens.plans.checks import star_constraint_violations
from starlens.session import pin, run_together
from starlens.sources.star_tables import DIMENSION_KEYS, StarStore

#: Dimensions whose rows are merged; an edition's year has one spelling.
MERGED_DIMENSIONS = ("category", "film", "winner")


def merged_rows(dimension: DataFrame, awards: DataFrame, id_column: str, text: str) -> DataFrame:
    """(old_id, new_id, spelling) for every row whose text has variants.

    ``new_id`` is the lowest id of its group, ``spelling`` the text of the row with most awards, of the lowest id among equals.
    """
    counts = awards.groupBy(id_column).agg(F.count("*").alias("_awards"))
    forms = dimension.select(id_column, text, name_normal_form(text).alias("_form"))
    shared = forms.groupBy("_form").agg(F.count("*").alias("_rows")).where("_rows > 1").select("_form")
    variants = pin(forms.join(shared, "_form").join(counts, id_column, "left"))
    groups = variants.groupBy("_form").agg(
        F.min(id_column).alias("new_id"),
        F.max_by(text, F.struct(F.coalesce("_awards", F.lit(0)), -F.col(id_column))).alias("spelling"))
    return variants.select("_form", F.col(id_column).alias("old_id")).join(groups, "_form").drop("_form")


def _pinned_rows(dimension: DataFrame, awards: DataFrame, id_column: str, text: str) -> DataFrame:
    return pin(merged_rows(dimension, awards, id_column, text))


def usual_spellings(winners: DataFrame) -> DataFrame:
    """(ethnicity, spelling): the variant of each ethnicity that most winners hold, by code point among equals."""
    counts = winners.groupBy("ethnicity").agg(F.count("*").alias("_n")).withColumn("_form", name_normal_form("ethnicity"))
    best = counts.groupBy("_form").agg(F.min(F.struct(-F.col("_n"), F.col("ethnicity"))).alias("_best"))
    return counts.join(best, "_form").select("ethnicity", F.col("_best.ethnicity").alias("spelling"))


def plan_merge(star: Star) -> Star:
    """The five tables with spelling variants merged, computed but not written.

    Of awards that then share winner, category and edition, the lowest id stays. A star without variants is unchanged.
    """
    merged, award = dict(star), star["award"]
    # No dimension needs what another one merges, so their variants are sought at the same time.
    found = run_together(award.sparkSession, *[
        partial(_pinned_rows, star[table], award, *DIMENSION_KEYS[table]) for table in MERGED_DIMENSIONS])
    for table, rows in zip(MERGED_DIMENSIONS, found, strict=True):
        id_column, text = DIMENSION_KEYS[table]
        kept = star[table].join(rows.where("old_id <> new_id").select(F.col("old_id").alias(id_column)), id_column, "left_anti")
        spelled = rows.where("old_id = new_id").select(F.col("old_id").alias(id_column), "spelling")
        merged[table] = kept.join(spelled, id_column, "left").withColumn(text, F.coalesce("spelling", text)).select(
            star[table].columns)
        moved = rows.where("old_id <> new_id").select(F.col("old_id").alias(id_column), "new_id")
        award = award.join(moved, id_column, "left").withColumn(id_column, F.coalesce("new_id", id_column)).drop("new_id")
    usual = usual_spellings(merged["winner"])
    merged["winner"] = merged["winner"].join(usual, "ethnicity", "left").withColumn(
        "ethnicity", F.coalesce("spelling", "ethnicity")).select(star["winner"].columns)
    key = ["winner_id", "category_id", "edition_id"]
    rest = [c for c in award.columns if c not in ("award_id", *key)]
    first = award.groupBy(*key).agg(F.min(F.struct("award_id", *rest)).alias("_first"))
    merged["award"] = first.select(*key, "_first.*").select(star["award"].columns)
    return merged


def merge_spelling_variants(store: StarStore) -> None:
    """Replace the star of ``store`` by one without spelling variants; write nothing if that would break a star rule."""
    planned = pin_planned(plan_merge(store.read(with_lineage=True)))
    bad = star_constraint_violations(planned).limit(20).collect()
    if bad:
        raise LoadRejected(f"merge breaks star rules, nothing written: {[tuple(r) for r in bad]}")
    store.write_load(0, planned, replace_all=True)


def awards_with_texts(star: Star) -> DataFrame:
    """Every award with its ids and the texts they stand for."""
    return star_join(star, {"winner": ["name", "ethnicity"], "film": ["title"], "category": ["category"]}, ["edition_id"]).select(
        "award_id", "winner_id", "film_id", "category_id", "edition_id", "name", "ethnicity", "title", "category")
