"""One run from a delivered file to every table a reader needs.

:func:`refresh_star_and_reports` loads the star from the delivered lines
(writing the left-out lines to a quarantine table), writes the post-load
check report and flags failure, then rebuilds every analytical and chart
table from the stored star. It returns one row per written table with its
row count, read back from storage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans import awards, checks
from starlens.plans.loading import build_star
from starlens.sources.star_tables import StarStore

# Every analytical and chart table rebuilt from the stored star.
REPORTS: dict[str, Callable[[dict[str, DataFrame]], DataFrame]] = {
    "multi_award_films": awards.multi_award_films,
    "share_by_decade": awards.share_by_decade,
    "share_by_decade_category": awards.share_by_decade_category,
    "ethnicity_by_decade": awards.ethnicity_by_decade,
    "age_by_category": awards.age_by_category,
    "age_by_decade": awards.age_by_decade,
    "age_extremes": awards.age_extremes,
    "age_trend_by_category": awards.age_trend_by_category,
    "approx_age_quantiles_by_category": awards.approx_age_quantiles_by_category,
    "approx_distinct_winners_by_decade": awards.approx_distinct_winners_by_decade,
    "longest_win_gaps": awards.longest_win_gaps,
    "all_win_gaps": awards.all_win_gaps,
    "first_match_per_category": awards.first_match_per_category,
    "category_win_positions": awards.category_win_positions,
    "first_award_per_winner": awards.first_award_per_winner,
    "new_winners_per_decade": awards.new_winners_per_decade,
    "win_count_distribution": awards.win_count_distribution,
    "awards_by_edition_category": awards.awards_by_edition_category,
    "shared_category_years": awards.shared_category_years,
    "multi_category_same_year": awards.multi_category_same_year,
    "film_award_totals": awards.film_award_totals,
    "category_span": awards.category_span,
    "co_winner_components": awards.co_winner_components,
    "report_top_films": awards.report_top_films,
    "report_age_ranges": awards.report_age_ranges,
    "report_win_gaps": awards.report_win_gaps,
    "report_milestones": awards.report_milestones,
    "repeat_winners": checks.repeat_winners,
    "awards_per_category": checks.awards_per_category,
    "winners_by_ethnicity": checks.winners_by_ethnicity,
    "irregular_editions": checks.irregular_editions,
}


def refresh_star_and_reports(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Load, check and report in one run; returns (output, rows, failed) per written table.

    Layout under ``out_dir``: ``star/`` (the five tables), ``quarantine/``,
    ``checks/`` (the post-load check report) and ``reports/<name>/``.
    ``failed`` is true on the check report when orphans or duplicate award
    keys were found; the reports are still written so the problem can be inspected.
    """
    store = StarStore(spark, os.path.join(out_dir, "star"))
    build_star(lines, store, quarantine_path=os.path.join(out_dir, "quarantine"))
    star = store.read()
    written = []
    _, failed = checks.run_post_load_checks(star, os.path.join(out_dir, "checks"), raise_on_failure=False)
    written.append(("checks", os.path.join(out_dir, "checks"), failed))
    written.append(("quarantine", os.path.join(out_dir, "quarantine"), False))
    for name, fn in REPORTS.items():
        path = os.path.join(out_dir, "reports", name)
        fn(star).write.mode("overwrite").parquet(path)
        written.append((name, path, False))
    summary = None
    for name, path, flag in written:
        part = spark.read.parquet(path).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("output"), "rows", F.lit(flag).alias("failed"))
        summary = part if summary is None else summary.unionByName(part)
    return summary
