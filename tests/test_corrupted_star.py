"""Checks catch each kind of broken star, and agree with their SQL.

The star below is made up for the test and deliberately broken: a repeated
id, a repeated title, a null ethnicity, over-long text (with trailing spaces
that do not count), a year before 1927, a repeated award key, a null id and
awards pointing at missing rows.
"""

import os
import tempfile

import pytest

from starlens.functions.columns import int_from_text
from starlens.plans import awards as award_plans
from starlens.plans import checks
from starlens.sources.star_tables import read_star_files
from tests.oracle import assert_same, duck

EDITION = [(1, 1926), (2, 1950), (2, 1951), (3, 1960)]
CATEGORY = [(1, "Best Actress"), (2, "b" * 101), (3, "c" * 100 + "   ")]
FILM = [(1, "Dawn"), (2, "Dawn"), (3, None), (None, "Kite")]
WINNER = [(1, "Ada", 1910, None, "x" * 201, "White", None, None),
          (2, "Ben", None, None, None, None, "R", "O"),
          (3, "n" * 151, None, None, None, "Black", None, None),
          (4, "Cy", None, None, None, "White", None, "o" * 50 + " ")]
AWARD = [(1, 1, 1, 1, 1), (2, 1, 1, 1, 1), (3, 2, 2, 2, 2), (4, 9, 1, 1, 3), (5, 3, 7, 9, 8),
         (6, None, 1, 1, 2), (None, 4, 2, 3, 3)]


@pytest.fixture(scope="module")
def broken_dir(spark):
    folder = tempfile.mkdtemp(prefix="broken-star-")
    schemas = {
        "edition": ("edition_id long, year int", EDITION),
        "category": ("category_id long, category string", CATEGORY),
        "film": ("film_id long, title string", FILM),
        "winner": ("winner_id long, name string, birth_year int, birth_date date, birthplace string, "
                   "ethnicity string, religion string, orientation string", WINNER),
        "award": ("award_id long, winner_id long, film_id long, category_id long, edition_id long", AWARD),
    }
    for name, (schema, data) in schemas.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, name + ".parquet"))
    return folder


def test_violations_match_sql(spark, broken_dir):
    star = read_star_files(spark, broken_dir)
    assert_same(checks.star_constraint_violations(star), duck(broken_dir), checks.STAR_CONSTRAINT_VIOLATIONS_SQL)


def test_each_rule_is_caught(spark, broken_dir):
    star = read_star_files(spark, broken_dir)
    got = {(r.table_name, r.rule, r.row_id) for r in checks.star_constraint_violations(star).collect()}
    assert ("edition", "year_before_1927", 1) in got
    assert ("edition", "duplicate_id", 2) in got
    assert ("category", "too_long", 2) in got and ("category", "too_long", 3) not in got
    assert ("film", "duplicate_natural_key", 1) in got and ("film", "null_natural_key", 3) in got
    assert ("film", "null_id", None) in got
    assert ("winner", "null_required", 2) in got and ("winner", "too_long", 3) in got
    assert ("winner", "too_long", 1) in got and ("winner", "too_long", 4) not in got
    assert ("award", "duplicate_award_key", 1) in got and ("award", "duplicate_award_key", 2) in got
    assert ("award", "missing_parent", 4) in got and ("award", "missing_parent", 5) in got
    assert ("award", "missing_parent", 6) in got and ("award", "null_required", 6) in got


@pytest.mark.parametrize("query", ["orphan_counts", "duplicate_award_keys", "post_load_checks", "star_row_counts"])
def test_checks_match_sql(spark, broken_dir, query):
    star = read_star_files(spark, broken_dir)
    sql = getattr(checks, query.upper() + "_SQL")
    assert_same(getattr(checks, query)(star), duck(broken_dir), sql)


def test_post_load_checks_write_report_and_flag_failure(spark, broken_dir):
    star = read_star_files(spark, broken_dir)
    report_path = os.path.join(tempfile.mkdtemp(prefix="report-"), "checks")
    with pytest.raises(checks.StarCheckFailed):
        checks.run_post_load_checks(star, report_path)
    report = {r.check: r.value for r in spark.read.parquet(report_path).collect()}
    assert report["duplicate_award_keys"] == 1 and report["award_without_winner"] >= 2
    _, failed = checks.run_post_load_checks(star, report_path, raise_on_failure=False)
    assert failed


def test_age_trend_skips_categories_of_one_year_and_equal_ages_have_no_fit(spark):
    """Ages are made up; several partitions make Spark merge partial variances."""
    years = spark.createDataFrame([(1, 2005), (2, 2006)], "edition_id long, year int")
    people = spark.range(1, 1001, 1, 7).selectExpr(
        "id AS winner_id", "string(id) AS name", "CAST(IF(id <= 500, 1940 + id % 37, 1965 + id % 2) AS int) AS birth_year")
    awards = people.selectExpr("winner_id AS award_id", "winner_id", "1L AS film_id", "IF(winner_id <= 500, 1L, 2L) AS category_id",
                               "IF(winner_id <= 500, 1L, 1 + winner_id % 2) AS edition_id")
    star = {"award": awards, "winner": people, "edition": years,
            "category": spark.createDataFrame([(1, "One year"), (2, "Equal ages")], "category_id long, category string")}
    rows = award_plans.age_trend_by_category(star).collect()
    assert [(r.category, r.n, r.r2) for r in rows] == [("Equal ages", 500, None)]


def test_year_with_a_line_break_is_not_a_year(spark):
    texts = spark.createDataFrame([("1950\n",), ("1950",), ("1950.0\n",)], "t string")
    assert [r[0] for r in texts.select(int_from_text("t")).collect()] == [None, 1950, None]


def test_keys_of_a_large_table_are_dealt_to_more_tasks(spark, small_dir, monkeypatch):
    star = read_star_files(spark, small_dir)
    assert checks._tasks([star])["award"] == 1
    monkeypatch.setattr(checks, "TASK_ROWS", 100)
    assert checks._tasks([star])["award"] == 1 + star["award"].count() // 100
    assert checks.star_constraint_violations(star).count() == 0
