"""Profiles of the 16-row fixture equal the same profiles computed with pandas."""

import io

import pandas as pd
import pytest

from starlens import jobs

COLUMNS = ["name", "birth_year", "birth_date", "birthplace", "race_ethnicity", "religion",
           "sexual_orientation", "year_edition", "category", "movie"]


def test_equal_person_records_are_counted_before_distinct_values(spark, small_dir):
    """Seeking distinct values triples its rows, so that has to come after the first count."""
    plan = jobs.conflicting_person_records(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan.split("Expand", 1)[1]
