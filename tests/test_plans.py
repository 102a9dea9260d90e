"""Physical plans: no Cartesian products, no row-at-a-time Python, pruned scans."""

import re

import pytest

from starlens import jobs

STAR_QUERIES = [
    "multi_award_films", "share_by_decade", "share_by_decade_category", "ethnicity_by_decade", "age_by_category",
    "age_by_decade", "age_extremes", "first_match_per_category", "first_award_per_winner",
    "new_winners_per_decade", "win_count_distribution", "awards_by_edition_category", "multi_category_same_year",
    "film_award_totals", "repeat_winners", "awards_per_category", "irregular_editions", "orphan_counts",
    "duplicate_award_keys", "approx_distinct_winners_by_decade", "approx_age_quantiles_by_category",
    "age_trend_by_category",
]
LINE_QUERIES = ["valid_award_rows", "quarantine_award_rows", "file_load_audit", "null_profile_raw",
                "value_frequencies", "column_cardinalities", "conflicting_person_records", "approx_top_titles"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", STAR_QUERIES + LINE_QUERIES)
def test_no_cartesian_or_row_python(spark, small_dir, query):
    plan = plan_of(getattr(jobs, query)(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_fact_scan_reads_only_used_columns(spark, small_dir):
    plan = plan_of(jobs.share_by_decade(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    fact = [s for s in schemas if "award_id" in s or "winner_id" in s and "edition_id" in s]
    assert fact and all("film_id" not in s and "category_id" not in s for s in fact)


def test_line_scan_reads_only_used_columns(spark, small_dir):
    plan = plan_of(jobs.placeholder_count(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("movie" not in s and "birth_date" not in s for s in schemas)
