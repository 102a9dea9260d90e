"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds the delivered award lines (``award_rows.parquet``) and
the stored star (``edition``, ``category``, ``film``, ``winner`` and
``award``, each ``<name>.parquet``). Jobs read only the columns they need;
Parquet column pruning and filter pushdown do the rest.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.profile import profile_table
from starlens.plans import awards, checks, kept_reports, lines, loading, matching, merging, refresh, replacing
from starlens.session import pin, work_dir
from starlens.sources.award_csv import read_award_csv, write_award_csv
from starlens.sources.award_lines import read_landed_lines
from starlens.sources.star_tables import StarStore, read_star_files, register_star_views

AWARD_LINES = "award_rows"
READ_LINES = {"parquet": read_landed_lines, "csv": read_award_csv}


def award_lines(spark: SparkSession, data_dir: str, delivery: str = "parquet") -> DataFrame:
    """The delivered award lines of a data folder: ``award_rows.parquet``, or ``award_rows.csv`` for ``csv``."""
    return READ_LINES[delivery](spark, os.path.join(data_dir, f"{AWARD_LINES}.{delivery}"))


def stored_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored star of a data folder."""
    return read_star_files(spark, data_dir)


def _on_star(plan: Callable[[dict[str, DataFrame]], DataFrame]) -> Callable[..., DataFrame]:
    """The job that runs ``plan`` on the stored star of a folder."""
    def job(spark, data_dir):
        return plan(stored_star(spark, data_dir))

    job.__name__, job.__doc__ = plan.__name__, plan.__doc__
    return job


def _on_lines(plan: Callable[[DataFrame], DataFrame]) -> Callable[..., DataFrame]:
    """The job that runs ``plan`` on the delivered lines of a folder."""
    def job(spark, data_dir, delivery: str = "parquet"):
        return plan(award_lines(spark, data_dir, delivery))

    job.__name__, job.__doc__ = plan.__name__, plan.__doc__
    return job


# --------------------------------------------------------------------------- star analytics

multi_award_films = _on_star(awards.multi_award_films)
share_by_decade = _on_star(awards.share_by_decade)
age_by_category = _on_star(awards.age_by_category)
age_extremes = _on_star(awards.age_extremes)
longest_win_gaps = _on_star(awards.longest_win_gaps)
first_match_per_category = _on_star(awards.first_match_per_category)
report_top_films = _on_star(awards.report_top_films)
report_age_ranges = _on_star(awards.report_age_ranges)
report_win_gaps = _on_star(awards.report_win_gaps)
report_milestones = _on_star(awards.report_milestones)
all_win_gaps = _on_star(awards.all_win_gaps)
category_win_positions = _on_star(awards.category_win_positions)
first_award_per_winner = _on_star(awards.first_award_per_winner)
new_winners_per_decade = _on_star(awards.new_winners_per_decade)
win_count_distribution = _on_star(awards.win_count_distribution)
awards_by_edition_category = _on_star(awards.awards_by_edition_category)
shared_category_years = _on_star(awards.shared_category_years)
multi_category_same_year = _on_star(awards.multi_category_same_year)
share_by_decade_category = _on_star(awards.share_by_decade_category)
share_change_like_for_like = _on_star(awards.share_change_like_for_like)
ethnicity_by_decade = _on_star(awards.ethnicity_by_decade)
age_by_decade = _on_star(awards.age_by_decade)
film_award_totals = _on_star(awards.film_award_totals)
age_trend_by_category = _on_star(awards.age_trend_by_category)
approx_distinct_winners_by_decade = _on_star(awards.approx_distinct_winners_by_decade)
approx_age_quantiles_by_category = _on_star(awards.approx_age_quantiles_by_category)
category_span = _on_star(awards.category_span)
repeat_win_chance = _on_star(awards.repeat_win_chance)
co_winner_components = _on_star(awards.co_winner_components)


def ad_hoc_sql(spark, data_dir, sql: str | None = None):
    """Run SQL text over the five stored tables, registered as views under their own names.

    Without ``sql`` it runs a default question: awards per ceremony year and category.
    """
    register_star_views(stored_star(spark, data_dir))
    return spark.sql(sql or DEFAULT_AD_HOC_SQL)


DEFAULT_AD_HOC_SQL = """
SELECT e.year, c.category, count(*) AS awards
FROM award a JOIN edition e ON e.edition_id = a.edition_id JOIN category c ON c.category_id = a.category_id
GROUP BY e.year, c.category
"""


# --------------------------------------------------------------------------- star checks

star_row_counts = _on_star(checks.star_row_counts)
orphan_counts = _on_star(checks.orphan_counts)
duplicate_award_keys = _on_star(checks.duplicate_award_keys)
winner_null_audit = _on_star(checks.winner_null_audit)
repeat_winners = _on_star(checks.repeat_winners)
awards_per_category = _on_star(checks.awards_per_category)
winners_by_ethnicity = _on_star(checks.winners_by_ethnicity)
irregular_editions = _on_star(checks.irregular_editions)


def post_load_checks(spark, data_dir, out_dir: str | None = None):
    """Write the post-load check report as a table and return it read back, whatever it found.

    A flag beside the report says whether there are orphans or duplicate award keys.
    """
    path = out_dir or work_dir(spark, "post-load-checks")
    report, _ = checks.run_post_load_checks(stored_star(spark, data_dir), path, raise_on_failure=False)
    return report


star_constraint_violations = _on_star(checks.star_constraint_violations)


# --------------------------------------------------------------------------- delivered lines

read_award_file = _on_lines(lines.read_award_file)
clean_award_rows = _on_lines(lines.clean_award_rows)
valid_award_rows = _on_lines(lines.valid_award_rows)
quarantine_award_rows = _on_lines(lines.quarantine_award_rows)
file_load_audit = _on_lines(lines.file_load_audit)
table_shape = _on_lines(lines.table_shape)
schema_profile = _on_lines(lines.schema_profile)
null_profile_raw = _on_lines(lines.null_profile_raw)
null_profile_clean = _on_lines(lines.null_profile_clean)
orientation_values_first_seen = _on_lines(lines.orientation_values_first_seen)
placeholder_count = _on_lines(lines.placeholder_count)
value_frequencies = _on_lines(lines.value_frequencies)
detect_column_formats = _on_lines(lines.detect_column_formats)
edition_year_frequencies = _on_lines(lines.edition_year_frequencies)
edition_year_range = _on_lines(lines.edition_year_range)
column_cardinalities = _on_lines(lines.column_cardinalities)
repeated_names = _on_lines(lines.repeated_names)
birth_year_summary = _on_lines(lines.birth_year_summary)
lines_per_decade = _on_lines(lines.lines_per_decade)
first_rows = _on_lines(lines.first_rows)
profile_award_file = _on_lines(lines.profile_award_file)
unparseable_birth_dates = _on_lines(lines.unparseable_birth_dates)
conflicting_person_records = _on_lines(lines.conflicting_person_records)
winner_attribute_drift = _on_lines(lines.winner_attribute_drift)
name_spelling_variants = _on_lines(lines.name_spelling_variants)
late_lines = _on_lines(lines.late_lines)
approx_top_titles = _on_lines(lines.approx_top_titles)


def profile_any_table(spark, data_dir, table: str = "lineitem"):
    """Profile every column of one stored table of the folder, whatever its columns are."""
    return profile_table(spark.read.parquet(os.path.join(data_dir, f"{table}.parquet")))


# --------------------------------------------------------------------------- loads
#
# Jobs that write take a fresh folder beside the session's checkpoints; the
# delivered star stays read-only and serves as the base of incremental loads.

def build_star(spark, data_dir, out_dir: str | None = None, delivery: str = "parquet"):
    """First load of the delivered lines into a new star; returns the written awards read back."""
    out_dir = out_dir or work_dir(spark, "star")
    store = StarStore(spark, out_dir)
    result = loading.build_star(award_lines(spark, data_dir, delivery), store,
                                quarantine_path=os.path.join(out_dir, "_quarantine"))
    return result.awards


def load_csv_delivery(spark, data_dir, out_dir: str | None = None):
    """First load of a folder of headed CSV files into a new star; the written awards, each with its ``record``.

    ``record`` is the place of the award's record in the whole delivery, from 1. A file that lacks a column, or a record
    with too many fields, stops the load before any table is written. Left-out records go to ``_quarantine``.
    """
    out_dir = out_dir or work_dir(spark, "star")
    result = loading.build_star(read_award_csv(spark, data_dir), StarStore(spark, out_dir),
                                quarantine_path=os.path.join(out_dir, "_quarantine"))
    return result.awards.withColumnRenamed("src_row", "record")


def export_award_csv(spark, data_dir, out_dir: str | None = None):
    """Write the stored awards as headed CSV files in a delivery's format; the records read back from them, typed."""
    path = out_dir or work_dir(spark, "award-csv")
    write_award_csv(loading.delivery_records(stored_star(spark, data_dir)), path)
    return loading.typed_records(read_award_csv(spark, path))


def merge_spelling_variants(spark, data_dir, out_dir: str | None = None, delivery: str = "parquet"):
    """Load the delivered lines into a new star and merge what differs only in spelling; its awards with their texts."""
    out_dir = out_dir or work_dir(spark, "merged-star")
    store = StarStore(spark, out_dir)
    loading.build_star(award_lines(spark, data_dir, delivery), store)
    merging.merge_spelling_variants(store)
    return merging.awards_with_texts(store.read())


def append_batch_to_star(spark, data_dir, out_dir: str | None = None, delivery: str = "parquet"):
    """Append the delivered lines to the stored star; returns the added awards."""
    store = StarStore(spark, out_dir or work_dir(spark, "append"), base=stored_star(spark, data_dir))
    return loading.append_batch(award_lines(spark, data_dir, delivery), store).awards


def replace_ceremonies(spark, data_dir, out_dir: str | None = None, delivery: str = "parquet", years=None):
    """Write the stored star with the delivered ceremonies replaced as a new star; returns every award that changed."""
    store = StarStore(spark, out_dir or work_dir(spark, "replaced-star"))
    valid = lines.valid_award_rows(award_lines(spark, data_dir, delivery))
    return replacing.replace_ceremonies(valid, stored_star(spark, data_dir), store, years)


def match_new_names(spark, data_dir, delivery: str = "parquet", max_edits: int = 2):
    """Delivered names that are not stored, with the stored people whose names they probably misspell."""
    return matching.match_new_names(award_lines(spark, data_dir, delivery), stored_star(spark, data_dir)["winner"], max_edits)


def update_reports_on_append(spark, data_dir, out_dir: str | None = None, delivery: str = "parquet"):
    """Append the delivered lines to the stored star and update its kept reports; returns every report row that changed."""
    out_dir = out_dir or work_dir(spark, "kept-reports")
    stored = stored_star(spark, data_dir)
    store = StarStore(spark, os.path.join(out_dir, "star"), base=stored)
    reports = kept_reports.KeptReports(spark, os.path.join(out_dir, "reports"))
    reports.update(stored)
    loading.append_batch(award_lines(spark, data_dir, delivery), store)
    return reports.update(store.read())


def load_batch_strict(spark, data_dir, out_dir: str | None = None, delivery: str = "parquet"):
    """All-or-nothing load of the delivered lines; returns every (src_row, rule) broken."""
    store = StarStore(spark, out_dir or work_dir(spark, "strict"), base=stored_star(spark, data_dir))
    violations, _ = loading.load_batch_strict(award_lines(spark, data_dir, delivery), store)
    return violations


def batch_overlap_with_star(spark, data_dir, delivery: str = "parquet"):
    return loading.batch_overlap(award_lines(spark, data_dir, delivery), stored_star(spark, data_dir))


def update_stored_winners(spark, data_dir, out_dir: str | None = None, delivery: str = "parquet"):
    """Write the stored winners with the newest delivered attributes as a new table; returns every replaced value.

    The table is complete once Spark has committed it, and the stored one is left as it is.
    """
    path = os.path.join(out_dir or work_dir(spark, "winners"), "winner.parquet")
    updated = pin(lines.updated_winners(award_lines(spark, data_dir, delivery), stored_star(spark, data_dir)["winner"]))
    updated.drop("changes").write.parquet(path)
    return updated.select("winner_id", F.explode("changes").alias("change")).select("winner_id", "change.*")


def refresh_star_and_reports(spark, data_dir, out_dir: str | None = None, delivery: str = "parquet"):
    """From the delivered lines: load a new star, write the checks and every report table."""
    return refresh.refresh_star_and_reports(spark, award_lines(spark, data_dir, delivery),
                                            out_dir or work_dir(spark, "refresh"))
