"""Laws of the loads: dense ids, rerun gives the same tables, restart after a stop, all-or-nothing."""

import re
import tempfile

from starlens.jobs import award_lines, stored_star
from starlens.operators.rules import first_per_key
from starlens.sources.star_tables import StarStore


def table_rows(star, t):
    return sorted(tuple(r) for r in star[t].collect())


def test_stopped_load_leaves_no_trace_in_a_different_one(spark):
    store = StarStore(spark, tempfile.mkdtemp(prefix="stopped-load-"))
    category = lambda i, name: {"category": spark.createDataFrame([(i, name)], "category_id long, category string")}
    store.write_load(0, category(1, "Best Actor"))
    store.write_tables(category(2, "Of the stopped load"))
    store.write_load(store.next_load(), {"edition": spark.createDataFrame([(1, 1950)], "edition_id long, year int")})
    assert table_rows(store.read(), "category") == [(1, "Best Actor")]
    assert table_rows(store.read(), "edition") == [(1, 1950)]


def test_stopped_rebuild_still_shows_the_old_star(spark):
    store = StarStore(spark, tempfile.mkdtemp(prefix="stopped-rebuild-"))
    film = lambda i, title: {"film": spark.createDataFrame([(i, title)], "film_id long, title string")}
    store.write_load(0, film(1, "Old"), replace_all=True)
    store.write_load(1, film(2, "Older still"))
    store.write_tables(film(1, "New"))
    assert table_rows(store.read(), "film") == [(1, "Old"), (2, "Older still")]
    store.write_load(0, film(1, "New"), replace_all=True)
    assert table_rows(store.read(), "film") == [(1, "New")] and store.committed_loads() == [0]


def test_first_line_of_a_key_carries_the_key_once(spark):
    lines = spark.createDataFrame([(2, "Ann", "b"), (1, "Ann", None), (3, None, "c")], "src_row long, name string, movie string")
    firsts = first_per_key(lines, ["name"])
    assert {tuple(r) for r in firsts.collect()} == {(1, "Ann", None), (3, None, "c")}
    carried = re.search(r"min_by\(struct\(([^)]*)\)", firsts._jdf.queryExecution().optimizedPlan().toString())[1]
    assert "movie" in carried and "name" not in carried
