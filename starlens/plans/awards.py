"""Analytical questions over the award star.

Each function takes the star (a mapping from table name to DataFrame) and
returns a lazy DataFrame. Beside most functions is the same question written
as plain SQL over the five tables; tests run that text in DuckDB and compare.

Scale notes, true of every query here:

* The fact joins fixed-size dimensions (edition, category) by a size-checked
  broadcast and growing ones (film, winner) by sort-merge on the id, with
  adaptive skew splitting for hot ids.
* Aggregations are partial before the shuffle, so a hot group (one category
  with 10% of awards, one person with hundreds) is reduced map-side.
* "First per group" is an aggregation (``min_by`` over a struct order),
  never a window over the group.
* Ordered scans within groups (gaps between wins, positions within a
  category) run through :mod:`starlens.operators.sequence`, which splits hot
  groups across tasks.
* Only small results (per decade, per category, top-k) are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.columns import (
    decade, mapped_value, title_year_label, two_line_label,
    year_span_label)
from starlens.operators.analytics import (
    consecutive_pairs, extremes, first_per_group, group_stats, share_per_group)
from starlens.operators.graph import connected_components
from starlens.operators.joins import star_join
from starlens.operators.sequence import scan_groups

Star = dict[str, DataFrame]

EXCLUDED_ETHNICITY = "White"

# Chart colours per ethnicity value; any other value is drawn gray.
ETHNICITY_COLOURS = {"Black": "#2c7bb6", "Hispanic": "#d7191c", "Asian": "#1a9641",
                     "Multiracial": "#fdae61"}
OTHER_COLOUR = "gray"


def _sorted_listagg(column: str, sep: str = ", ") -> F.Column:
    return F.expr(f"listagg({column}, '{sep}') WITHIN GROUP (ORDER BY {column})")


def _per_winner(star: Star, dims: dict[str, list[str]], keys: list) -> DataFrame:
    """Awards counted per (winner_id, keys...) before the join with ``winner``.

    A person with a third of all awards becomes a handful of rows here, so
    the join with the winner dimension neither shuffles the whole fact nor
    sees a hot key. Fixed-size dimensions in ``dims`` are joined first, by
    checked broadcast.
    """
    f = star_join(star, dims, ["winner_id"])
    return f.groupBy("winner_id", *keys).agg(F.count("*").alias("_n"))


def _with_winner(per: DataFrame, star: Star, columns: list[str]) -> DataFrame:
    return per.join(star["winner"].select("winner_id", *columns), "winner_id")


def _ages(star: Star, dims: dict[str, list[str]]) -> DataFrame:
    dims = {"winner": ["birth_year"], "edition": ["year"], **dims}
    if "birth_year" not in dims["winner"]:
        dims["winner"] = dims["winner"] + ["birth_year"]
    f = star_join(star, dims).where(F.col("birth_year").isNotNull())
    return f.withColumn("age", (F.col("year") - F.col("birth_year")).cast("int"))


def _grouped_ages(star: Star, dims: dict[str, list[str]], keys: list) -> DataFrame:
    """(keys..., age, _n): award counts per key and age, pre-aggregated per winner before the join."""
    per = _per_winner(star, {"edition": ["year"], **dims}, ["year", *keys])
    f = _with_winner(per, star, ["birth_year"]).where(F.col("birth_year").isNotNull())
    return f.withColumn("age", (F.col("year") - F.col("birth_year")).cast("int"))


def _age_stats(ages: DataFrame, keys: list) -> DataFrame:
    """Count, exact rounded mean, minimum and maximum age per key, from rows weighted by ``_n``."""
    return group_stats(ages, keys, "age", weight="_n")


# --------------------------------------------------------------------------- films

def multi_award_films(star: Star, min_awards: int = 2) -> DataFrame:
    """Films with at least ``min_awards`` awards in one ceremony, with their categories.

    A title is one film, so remakes in other years form other groups. The
    category list is sorted by code point and keeps repeats.
    """
    f = star_join(star, {"film": ["title"], "edition": ["year"], "category": ["category"]})
    # Awards are counted per category first, so a group's buffer holds one
    # entry per distinct category rather than one per award, however hot the film.
    per = f.groupBy("title", "year", "category").agg(F.count("*").alias("_n"))
    g = per.groupBy("title", "year").agg(
        F.sum("_n").alias("awards"), F.sort_array(F.collect_list(F.struct("category", "_n"))).alias("_c"))
    categories = F.array_join(F.flatten(F.transform(
        "_c", lambda c: F.array_repeat(c["category"], c["_n"].cast("int")))), ", ")
    return g.where(F.col("awards") >= min_awards).select(
        "title", F.col("year").cast("int").alias("year"), "awards", categories.alias("categories"))


MULTI_AWARD_FILMS_SQL = """
SELECT f.title, e.year, count(*)::BIGINT AS awards,
       string_agg(c.category, ', ' ORDER BY c.category) AS categories
FROM award a
JOIN film f ON f.film_id = a.film_id
JOIN edition e ON e.edition_id = a.edition_id
JOIN category c ON c.category_id = a.category_id
GROUP BY f.title, e.year
HAVING count(*) >= 2
"""


def report_top_films(star: Star, k: int = 15) -> DataFrame:
    """Chart table: the ``k`` films with most awards in one ceremony, labelled ``title (year)``."""
    films = multi_award_films(star).drop("categories")
    top = films.orderBy(F.col("awards").desc(), F.col("year").asc(), F.col("title").asc()).limit(k)
    return top.withColumn("label", title_year_label("title", "year"))


REPORT_TOP_FILMS_SQL = """
SELECT title, year, awards, title || ' (' || CAST(year AS VARCHAR) || ')' AS label
FROM (""" + MULTI_AWARD_FILMS_SQL + """) m
ORDER BY awards DESC, year ASC, title ASC
LIMIT 15
"""


def film_award_totals(star: Star) -> DataFrame:
    """Awards per film over all ceremonies, with the number and span of its years.

    Awards are reduced per film before the title is joined, so a film with many awards joins as one row.
    """
    per_film = star_join(star, {"edition": ["year"]}, ["film_id"]).groupBy("film_id").agg(
        F.count("*").alias("awards"), F.count_distinct("year").alias("editions"),
        F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"))
    titles = star["film"].groupBy("film_id").agg(F.min("title").alias("title"), F.count("*").alias("_rows"))
    return per_film.join(titles, "film_id").select(
        "film_id", "title", (F.col("awards") * F.col("_rows")).alias("awards"), "editions", "first_year", "last_year")


FILM_AWARD_TOTALS_SQL = """
SELECT a.film_id, min(f.title) AS title, count(*)::BIGINT AS awards,
       count(DISTINCT e.year)::BIGINT AS editions, min(e.year) AS first_year, max(e.year) AS last_year
FROM award a JOIN film f ON f.film_id = a.film_id JOIN edition e ON e.edition_id = a.edition_id
GROUP BY a.film_id
"""


# --------------------------------------------------------------------------- shares


def share_by_decade(star: Star, excluded: str = EXCLUDED_ETHNICITY) -> DataFrame:
    """Per decade: awards, awards to winners whose ethnicity is not exactly ``excluded``, and their percentage."""
    per = _per_winner(star, {"edition": ["year"]}, [decade("year").alias("decade")])
    f = _with_winner(per, star, ["ethnicity"])
    g = share_per_group(f, ["decade"], F.col("ethnicity") != excluded, weight="_n")
    return g.select("decade", "total", "matching", "pct").orderBy("decade")


SHARE_BY_DECADE_SQL = """
SELECT decade, total, matching,
       CAST(sign(matching) * ((2000 * abs(matching) + total) // (2 * total)) AS DOUBLE) / 10 AS pct
FROM (SELECT CAST(e.year - e.year % 10 AS INTEGER) AS decade, count(*)::BIGINT AS total,
             count(*) FILTER (WHERE w.ethnicity <> 'White')::BIGINT AS matching
      FROM award a JOIN winner w ON w.winner_id = a.winner_id
      JOIN edition e ON e.edition_id = a.edition_id
      GROUP BY 1) t
"""


def share_by_decade_category(star: Star, excluded: str = EXCLUDED_ETHNICITY) -> DataFrame:
    """As :func:`share_by_decade`, per category name and decade."""
    per = _per_winner(star, {"edition": ["year"], "category": ["category"]},
                      ["category", decade("year").alias("decade")])
    f = _with_winner(per, star, ["ethnicity"])
    g = share_per_group(f, ["category", "decade"], F.col("ethnicity") != excluded, weight="_n")
    return g.select("category", "decade", "total", "matching", "pct")


SHARE_BY_DECADE_CATEGORY_SQL = """
SELECT category, decade, total, matching,
       CAST(sign(matching) * ((2000 * abs(matching) + total) // (2 * total)) AS DOUBLE) / 10 AS pct
FROM (SELECT c.category, CAST(e.year - e.year % 10 AS INTEGER) AS decade, count(*)::BIGINT AS total,
             count(*) FILTER (WHERE w.ethnicity <> 'White')::BIGINT AS matching
      FROM award a JOIN winner w ON w.winner_id = a.winner_id
      JOIN edition e ON e.edition_id = a.edition_id
      JOIN category c ON c.category_id = a.category_id
      GROUP BY 1, 2) t
"""


def share_change_like_for_like(star: Star, excluded: str = EXCLUDED_ETHNICITY) -> DataFrame:
    """Per decade: did awards to winners other than ``excluded`` become likelier than ten years earlier, category by category?

    ``odds_ratio`` is the Mantel-Haenszel estimate over the ``categories`` awarded in both decades, above 1 for a rise;
    ``chi_square`` is its test statistic without continuity correction. Each is NULL where its divisor is 0.
    """
    counts = F.struct(F.col("matching").cast("double").alias("yes"), (F.col("total") - F.col("matching")).cast("double").alias("no"))
    none = F.lit(None).cast("struct<yes:double,no:double>")
    # Every count stands for its own decade and for the one it is compared with, so one grouping pairs them.
    uses = F.array(F.struct(F.col("decade"), counts.alias("now"), none.alias("before")),
                   F.struct((F.col("decade") + 10).alias("decade"), none.alias("now"), counts.alias("before")))
    both = (share_by_decade_category(star, excluded).select("category", F.explode(uses).alias("u")).groupBy("category", "u.decade")
            .agg(F.max("u.now").alias("now"), F.max("u.before").alias("before")).where("now IS NOT NULL AND before IS NOT NULL")
            .selectExpr("decade", "now.yes AS a", "now.no AS b", "before.yes AS c", "before.no AS d",
                        "now.yes + now.no + before.yes + before.no AS n"))
    return both.groupBy("decade").agg(
        F.count("*").alias("categories"), F.expr("try_divide(sum(a * d / n), sum(b * c / n))").alias("odds_ratio"),
        F.expr("try_divide(power(sum(a) - sum((a + b) * (a + c) / n), 2), "
               "sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))))").alias("chi_square"))


SHARE_CHANGE_LIKE_FOR_LIKE_SQL = f"""
WITH s AS ({SHARE_BY_DECADE_CATEGORY_SQL}),
     t AS (SELECT x.decade, x.matching::DOUBLE AS a, (x.total - x.matching)::DOUBLE AS b, y.matching::DOUBLE AS c,
                  (y.total - y.matching)::DOUBLE AS d, (x.total + y.total)::DOUBLE AS n
           FROM s x JOIN s y ON y.category = x.category AND y.decade = x.decade - 10)
SELECT decade, count(*)::BIGINT AS categories, sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
       power(sum(a) - sum((a + b) * (a + c) / n), 2)
       / nullif(sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))), 0) AS chi_square
FROM t GROUP BY decade
"""


def ethnicity_by_decade(star: Star) -> DataFrame:
    """Awards per decade and exact winner ethnicity value (NULL is its own value)."""
    per = _per_winner(star, {"edition": ["year"]}, [decade("year").alias("decade")])
    f = _with_winner(per, star, ["ethnicity"])
    return f.groupBy("decade", "ethnicity").agg(F.sum("_n").alias("awards"))


ETHNICITY_BY_DECADE_SQL = """
SELECT CAST(e.year - e.year % 10 AS INTEGER) AS decade, w.ethnicity, count(*)::BIGINT AS awards
FROM award a JOIN winner w ON w.winner_id = a.winner_id JOIN edition e ON e.edition_id = a.edition_id
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- ages

def age_by_category(star: Star) -> DataFrame:
    """Per category name: exact mean age at winning (rounded half away from zero), youngest and oldest."""
    stats = _age_stats(_grouped_ages(star, {"category": ["category"]}, ["category"]), ["category"])
    return stats.select("category", "mean_age", "min_age", "max_age").orderBy("mean_age", "category")


def age_totals_by_category(star: Star) -> DataFrame:
    """Per category name, what a mean age is made of: ``known`` ages, their sum ``total_age``, and the extremes."""
    stats = _age_stats(_grouped_ages(star, {"category": ["category"]}, ["category"]), ["category"])
    return stats.select("category", "known", F.col("_sum").alias("total_age"), "min_age", "max_age")


AGE_BY_CATEGORY_SQL = """
SELECT category,
       CAST(sign(s) * ((20 * abs(s) + n) // (2 * n)) AS DOUBLE) / 10 AS mean_age,
       min_age, max_age
FROM (SELECT c.category, sum(e.year - w.birth_year)::BIGINT AS s, count(*)::BIGINT AS n,
             min(e.year - w.birth_year)::INTEGER AS min_age, max(e.year - w.birth_year)::INTEGER AS max_age
      FROM award a JOIN winner w ON w.winner_id = a.winner_id
      JOIN edition e ON e.edition_id = a.edition_id
      JOIN category c ON c.category_id = a.category_id
      WHERE w.birth_year IS NOT NULL
      GROUP BY c.category) t
"""


def report_age_ranges(star: Star) -> DataFrame:
    """Chart table: age by category with the distances from the rounded mean to the extremes."""
    stats = _age_stats(_grouped_ages(star, {"category": ["category"]}, ["category"]), ["category"])
    return stats.select(
        "category", "mean_age", "min_age", "max_age",
        ((F.col("_mean_units") - F.col("min_age") * 10) / F.lit(10.0)).alias("below"),
        ((F.col("max_age") * 10 - F.col("_mean_units")) / F.lit(10.0)).alias("above"),
    ).orderBy("mean_age", "category")


REPORT_AGE_RANGES_SQL = """
SELECT category, CAST(u AS DOUBLE) / 10 AS mean_age, min_age, max_age,
       CAST(u - 10 * min_age AS DOUBLE) / 10 AS below, CAST(10 * max_age - u AS DOUBLE) / 10 AS above
FROM (SELECT category, sign(s) * ((20 * abs(s) + n) // (2 * n)) AS u, min_age, max_age
      FROM (SELECT c.category, sum(e.year - w.birth_year)::BIGINT AS s, count(*)::BIGINT AS n,
                   min(e.year - w.birth_year)::INTEGER AS min_age, max(e.year - w.birth_year)::INTEGER AS max_age
            FROM award a JOIN winner w ON w.winner_id = a.winner_id
            JOIN edition e ON e.edition_id = a.edition_id
            JOIN category c ON c.category_id = a.category_id
            WHERE w.birth_year IS NOT NULL
            GROUP BY c.category) t) u
"""


def age_by_decade(star: Star) -> DataFrame:
    """Per decade: awards with a known birth year, exact rounded mean age, youngest and oldest."""
    ages = _grouped_ages(star, {}, []).withColumn("decade", decade("year"))
    return _age_stats(ages, ["decade"]).select("decade", "known", "mean_age", "min_age", "max_age") \
        .orderBy("decade")


AGE_BY_DECADE_SQL = """
SELECT decade, n AS known, CAST(sign(s) * ((20 * abs(s) + n) // (2 * n)) AS DOUBLE) / 10 AS mean_age,
       min_age, max_age
FROM (SELECT CAST(e.year - e.year % 10 AS INTEGER) AS decade, sum(e.year - w.birth_year)::BIGINT AS s,
             count(*)::BIGINT AS n, min(e.year - w.birth_year)::INTEGER AS min_age,
             max(e.year - w.birth_year)::INTEGER AS max_age
      FROM award a JOIN winner w ON w.winner_id = a.winner_id
      JOIN edition e ON e.edition_id = a.edition_id
      WHERE w.birth_year IS NOT NULL
      GROUP BY 1) t
"""


def age_extremes(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` youngest and ``k`` oldest awards by age at winning; ties go to the smaller award id.

    Each half is a top-k (``orderBy`` + ``limit``), which Spark runs as a
    per-partition top-k and a merge, never a full sort.
    """
    ages = _ages(star, {"winner": ["name"], "category": ["category"]}).select(
        "award_id", "name", "category", F.col("year").cast("int").alias("year"), "age")
    both = extremes(ages, "age", k, "award_id", low="youngest", high="oldest")
    return both.orderBy(F.col("kind").desc(), F.col("age").asc(), F.col("award_id").asc()) \
        .select("name", "category", "year", "age", "kind")


_AGES_SQL = """
SELECT a.award_id, w.name, c.category, e.year, (e.year - w.birth_year)::INTEGER AS age
FROM award a JOIN winner w ON w.winner_id = a.winner_id
JOIN edition e ON e.edition_id = a.edition_id
JOIN category c ON c.category_id = a.category_id
WHERE w.birth_year IS NOT NULL
"""

AGE_EXTREMES_SQL = """
SELECT name, category, year, age, kind FROM (
  (SELECT name, category, year, age, 'youngest' AS kind FROM (""" + _AGES_SQL + """) t
   ORDER BY age ASC, award_id ASC LIMIT 5)
  UNION ALL
  (SELECT name, category, year, age, 'oldest' AS kind FROM (""" + _AGES_SQL + """) t
   ORDER BY age DESC, award_id ASC LIMIT 5))
"""


def age_trend_by_category(star: Star) -> DataFrame:
    """Least-squares line of age against ceremony year, per category with at least two distinct years.

    ``r2`` is NULL when every age in the category is equal.
    """
    ages = _ages(star, {"category": ["category"]}).withColumn("year", F.col("year").cast("double")) \
        .withColumn("age", F.col("age").cast("double"))
    g = ages.groupBy("category").agg(
        F.count("*").alias("n"), F.var_pop("year").alias("_vx"), F.var_pop("age").alias("_vy"),
        F.covar_pop("year", "age").alias("_cxy"), F.avg("year").alias("_mx"), F.avg("age").alias("_my"),
        (F.min("year") < F.max("year")).alias("_years"), (F.min("age") < F.max("age")).alias("_ages"))
    # Merged partial variances of equal values can differ slightly from zero, so the ranges decide.
    g = g.where("_years")
    slope = F.col("_cxy") / F.col("_vx")
    return g.select(
        "category", "n", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(F.col("_ages"), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
        .alias("r2"))


AGE_TREND_BY_CATEGORY_SQL = """
SELECT category, count(*)::BIGINT AS n, regr_slope(age, year) AS slope,
       regr_intercept(age, year) AS intercept,
       CASE WHEN var_pop(age) > 0 THEN regr_r2(age, year) END AS r2
FROM (SELECT c.category, CAST(e.year AS DOUBLE) AS year, CAST(e.year - w.birth_year AS DOUBLE) AS age
      FROM award a JOIN winner w ON w.winner_id = a.winner_id
      JOIN edition e ON e.edition_id = a.edition_id
      JOIN category c ON c.category_id = a.category_id
      WHERE w.birth_year IS NOT NULL) t
GROUP BY category
HAVING count(DISTINCT year) >= 2
"""


# --------------------------------------------------------------------------- sequences of wins

def all_win_gaps(star: Star) -> DataFrame:
    """Every interval between consecutive wins of a person, ordered by year then award id.

    One row per award that has a predecessor; two wins in one year give a gap of 0.
    """
    f = star_join(star, {"winner": ["name"], "edition": ["year"]})
    pairs = consecutive_pairs(f, ["winner_id"], ["year", "award_id"], "year")
    return pairs.select("award_id", "winner_id", "name", F.col("previous_year").cast("int").alias("previous_year"),
                        F.col("year").cast("int").alias("year"), "gap")


_GAPS_SQL = """
SELECT award_id, winner_id, name, previous_year, year, year - previous_year AS gap
FROM (SELECT a.award_id, a.winner_id, w.name, e.year,
             lag(e.year) OVER (PARTITION BY a.winner_id ORDER BY e.year, a.award_id) AS previous_year,
             row_number() OVER (PARTITION BY a.winner_id ORDER BY e.year, a.award_id) AS rn
      FROM award a JOIN winner w ON w.winner_id = a.winner_id
      JOIN edition e ON e.edition_id = a.edition_id) t
WHERE rn > 1
"""

ALL_WIN_GAPS_SQL = _GAPS_SQL


def longest_win_gaps(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` longest intervals between consecutive wins; ties go to the smaller later award id."""
    gaps = all_win_gaps(star)
    return gaps.orderBy(F.col("gap").desc(), F.col("award_id").asc()).limit(k) \
        .select("name", "previous_year", "year", "gap")


LONGEST_WIN_GAPS_SQL = """
SELECT name, previous_year, year, gap FROM (""" + _GAPS_SQL + """) g
ORDER BY gap DESC, award_id ASC LIMIT 10
"""


def report_win_gaps(star: Star, k: int = 10) -> DataFrame:
    """Chart table: the longest gaps with a ``name (from→to)`` label and the gap as text."""
    gaps = all_win_gaps(star).orderBy(F.col("gap").desc(), F.col("award_id").asc()).limit(k)
    return gaps.select(
        "name", "previous_year", "year", "gap",
        year_span_label("name", "previous_year", "year").alias("label"),
        F.concat(F.col("gap").cast("string"), F.lit(" years")).alias("gap_text"))


REPORT_WIN_GAPS_SQL = """
SELECT name, previous_year, year, gap,
       name || ' (' || CAST(previous_year AS VARCHAR) || '→' || CAST(year AS VARCHAR) || ')' AS label,
       CAST(gap AS VARCHAR) || ' years' AS gap_text
FROM (""" + _GAPS_SQL + """) g
ORDER BY gap DESC, award_id ASC LIMIT 10
"""


def category_win_positions(star: Star) -> DataFrame:
    """Every award numbered 1, 2, 3, ... within its category by ceremony year, then award id."""
    f = star_join(star, {"edition": ["year"], "category": ["category"]})
    scanned = scan_groups(f, ["category_id"], ["year", "award_id"], position="position")
    return scanned.select("award_id", "category", F.col("year").cast("int").alias("year"), "position")


CATEGORY_WIN_POSITIONS_SQL = """
SELECT a.award_id, c.category, e.year,
       row_number() OVER (PARTITION BY a.category_id ORDER BY e.year, a.award_id)::BIGINT AS position
FROM award a JOIN edition e ON e.edition_id = a.edition_id JOIN category c ON c.category_id = a.category_id
"""


def first_award_per_winner(star: Star) -> DataFrame:
    """Each person's first award (year and category), last year and number of awards.

    Awards are reduced per winner id before the winner dimension is joined.
    """
    f = star_join(star, {"edition": ["year"], "category": ["category"]}, ["winner_id"])
    order = F.struct(F.col("year"), F.col("award_id"))
    per = f.groupBy("winner_id").agg(
        F.min_by(F.struct("year", "category"), order).alias("_first"),
        F.max("year").alias("last_year"), F.count("*").alias("_n"))
    g = per.join(star["winner"].select("winner_id", "name"), "winner_id")
    return g.select("winner_id", "name", F.col("_first.year").cast("int").alias("first_year"),
                    F.col("_first.category").alias("first_category"),
                    F.col("last_year").cast("int").alias("last_year"), F.col("_n").alias("awards"))


FIRST_AWARD_PER_WINNER_SQL = """
SELECT winner_id, name, year AS first_year, category AS first_category, last_year, awards
FROM (SELECT a.winner_id, w.name, e.year, c.category,
             row_number() OVER (PARTITION BY a.winner_id ORDER BY e.year, a.award_id) AS rn,
             max(e.year) OVER (PARTITION BY a.winner_id) AS last_year,
             count(*) OVER (PARTITION BY a.winner_id)::BIGINT AS awards
      FROM award a JOIN winner w ON w.winner_id = a.winner_id
      JOIN edition e ON e.edition_id = a.edition_id
      JOIN category c ON c.category_id = a.category_id) t
WHERE rn = 1
"""


def new_winners_per_decade(star: Star) -> DataFrame:
    """Per decade: awards, first awards of a person, and awards to people who had won before.

    Awards are reduced per (winner id, decade), keeping each pair's earliest
    award, before the winner dimension is joined; a person's first award is
    then the earliest of those, and only its decade is counted.
    """
    f = star_join(star, {"edition": ["year"]}, ["winner_id"]).withColumn("decade", decade("year"))
    per = f.groupBy("winner_id", "decade").agg(
        F.count("*").alias("_n"), F.min(F.struct("year", "award_id")).alias("_first"))
    per = per.join(star["winner"].select("winner_id"), "winner_id")
    per_decade = per.groupBy("decade").agg(F.sum("_n").alias("awards"))
    firsts = per.groupBy("winner_id").agg(F.min(F.struct("_first", "decade")).alias("_f")) \
        .groupBy(F.col("_f.decade").alias("decade")).agg(F.count("*").alias("first_time"))
    out = per_decade.join(firsts, "decade", "left").fillna(0, ["first_time"])
    return out.select("decade", "awards", "first_time",
                      (F.col("awards") - F.col("first_time")).alias("returning")).orderBy("decade")


NEW_WINNERS_PER_DECADE_SQL = """
SELECT decade, count(*)::BIGINT AS awards, count(*) FILTER (WHERE rn = 1)::BIGINT AS first_time,
       count(*) FILTER (WHERE rn > 1)::BIGINT AS returning
FROM (SELECT CAST(e.year - e.year % 10 AS INTEGER) AS decade,
             row_number() OVER (PARTITION BY a.winner_id ORDER BY e.year, a.award_id) AS rn
      FROM award a JOIN winner w ON w.winner_id = a.winner_id
      JOIN edition e ON e.edition_id = a.edition_id) t
GROUP BY decade
"""


def first_match_per_category(star: Star, excluded: str = EXCLUDED_ETHNICITY) -> DataFrame:
    """Per category, the earliest award to a winner whose ethnicity is not exactly ``excluded``.

    The filter comes before the choice; ties in year go to the smaller award
    id. Each winner's earliest award per category is kept first, so the
    winner dimension joins one row per person and category.
    """
    f = star_join(star, {"edition": ["year"], "category": ["category"]}, ["winner_id"])
    per = first_per_group(f, ["winner_id", "category_id"], ["year", "award_id"], ["category"]) \
        .select("winner_id", "category_id", "_first.*")
    people = star["winner"].select("winner_id", "name", "ethnicity").where(F.col("ethnicity") != excluded)
    g = first_per_group(per.join(people, "winner_id"), ["category_id"], ["year", "award_id"],
                        ["category", "name", "ethnicity"])
    return g.select(F.col("_first.category").alias("category"), F.col("_first.name").alias("name"),
                    F.col("_first.ethnicity").alias("ethnicity"),
                    F.col("_first.year").cast("int").alias("year")).orderBy("year", "category")


FIRST_MATCH_PER_CATEGORY_SQL = """
SELECT category, name, ethnicity, year
FROM (SELECT c.category, w.name, w.ethnicity, e.year,
             row_number() OVER (PARTITION BY a.category_id ORDER BY e.year, a.award_id) AS rn
      FROM award a JOIN winner w ON w.winner_id = a.winner_id
      JOIN edition e ON e.edition_id = a.edition_id
      JOIN category c ON c.category_id = a.category_id
      WHERE w.ethnicity <> 'White') t
WHERE rn = 1
"""


def report_milestones(star: Star, colours: dict[str, str] | None = None,
                      default: str = OTHER_COLOUR) -> DataFrame:
    """Chart table: each category's first non-excluded winner, a two-line label and a colour."""
    first = first_match_per_category(star)
    return first.select("category", "name", "ethnicity", "year",
                        two_line_label("name", "ethnicity").alias("label"),
                        mapped_value("ethnicity", colours or ETHNICITY_COLOURS, default).alias("colour"))


REPORT_MILESTONES_SQL = """
SELECT category, name, ethnicity, year, name || chr(10) || '(' || ethnicity || ')' AS label,
       CASE ethnicity WHEN 'Black' THEN '#2c7bb6' WHEN 'Hispanic' THEN '#d7191c'
                      WHEN 'Asian' THEN '#1a9641' WHEN 'Multiracial' THEN '#fdae61' ELSE 'gray' END AS colour
FROM (""" + FIRST_MATCH_PER_CATEGORY_SQL + """) f
"""


# --------------------------------------------------------------------------- counts

def win_count_distribution(star: Star) -> DataFrame:
    """How many people won once, twice, and so on (NULL winner ids form one group)."""
    per = star["award"].groupBy("winner_id").agg(F.count("*").alias("wins"))
    return per.groupBy("wins").agg(F.count("*").alias("winners")).orderBy("wins")


WIN_COUNT_DISTRIBUTION_SQL = """
SELECT wins, count(*)::BIGINT AS winners
FROM (SELECT winner_id, count(*)::BIGINT AS wins FROM award GROUP BY winner_id) t
GROUP BY wins
"""


def awards_by_edition_category(star: Star) -> DataFrame:
    """Awards and distinct winners for every ceremony year and category pair that has awards."""
    f = star_join(star, {"edition": ["year"], "category": ["category"]}, ["winner_id"])
    return f.groupBy(F.col("year").cast("int").alias("year"), "category").agg(
        F.count("*").alias("awards"), F.count_distinct("winner_id").alias("winners"))


AWARDS_BY_EDITION_CATEGORY_SQL = """
SELECT e.year, c.category, count(*)::BIGINT AS awards, count(DISTINCT a.winner_id)::BIGINT AS winners
FROM award a JOIN edition e ON e.edition_id = a.edition_id JOIN category c ON c.category_id = a.category_id
GROUP BY e.year, c.category
"""


def shared_category_years(star: Star) -> DataFrame:
    """Category and year pairs with more than one award."""
    return awards_by_edition_category(star).where(F.col("awards") > 1)


SHARED_CATEGORY_YEARS_SQL = "SELECT * FROM (" + AWARDS_BY_EDITION_CATEGORY_SQL + ") t WHERE awards > 1"


def multi_category_same_year(star: Star) -> DataFrame:
    """People who won in two or more distinct categories in one ceremony, with the sorted list.

    Groups are formed and filtered on ids first; only the few qualifying
    (winner, year) pairs are joined with the winner dimension for the name.
    """
    f = star_join(star, {"edition": ["year"], "category": ["category"]}, ["winner_id"])
    distinct = f.select("winner_id", "year", "category").distinct()
    g = distinct.groupBy("winner_id", "year").agg(
        F.count("*").alias("categories"), _sorted_listagg("category").alias("category_list"))
    g = g.where(F.col("categories") >= 2)
    names = star["winner"].select("winner_id", "name").groupBy("winner_id").agg(F.min("name").alias("name"))
    return g.join(names, "winner_id").select(
        "winner_id", "name", F.col("year").cast("int").alias("year"), "categories", "category_list")


MULTI_CATEGORY_SAME_YEAR_SQL = """
SELECT winner_id, min(name) AS name, year, count(*)::BIGINT AS categories,
       string_agg(category, ', ' ORDER BY category) AS category_list
FROM (SELECT DISTINCT a.winner_id, w.name, e.year, c.category
      FROM award a JOIN winner w ON w.winner_id = a.winner_id
      JOIN edition e ON e.edition_id = a.edition_id
      JOIN category c ON c.category_id = a.category_id) t
GROUP BY winner_id, year
HAVING count(*) >= 2
"""


# --------------------------------------------------------------------------- estimates and graphs

def approx_distinct_winners_by_decade(star: Star, lg_config_k: int = 14) -> DataFrame:
    """Per decade: exact awards and an HLL estimate of distinct winners.

    HLL sketches are built per partition and merged, so memory is fixed per
    group whatever the number of people. With ``lg_config_k = 14`` the
    relative standard error is about 0.8%; small sets are kept as exact
    coupon lists, so counts below a few hundred come out exact.
    """
    f = star_join(star, {"edition": ["year"]}, ["winner_id"])
    g = f.groupBy(decade("year").alias("decade")).agg(
        F.count("*").alias("awards"),
        F.hll_sketch_estimate(F.hll_sketch_agg("winner_id", lg_config_k)).alias("distinct_winners"))
    return g.orderBy("decade")


EXACT_DISTINCT_WINNERS_BY_DECADE_SQL = """
SELECT CAST(e.year - e.year % 10 AS INTEGER) AS decade, count(*)::BIGINT AS awards,
       count(DISTINCT a.winner_id)::BIGINT AS distinct_winners
FROM award a JOIN edition e ON e.edition_id = a.edition_id GROUP BY 1
"""


def approx_age_quantiles_by_category(star: Star, accuracy: int = 10000) -> DataFrame:
    """Per category: exact count of ages and estimated quartiles, each an observed age.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its
    rank error is at most ``n / accuracy`` (0.01% of n by default).
    """
    ages = _ages(star, {"category": ["category"]})
    g = ages.groupBy("category").agg(
        F.count("*").alias("n"), F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return g.select("category", "n", F.col("_q")[0].cast("int").alias("q1"),
                    F.col("_q")[1].cast("int").alias("median"), F.col("_q")[2].cast("int").alias("q3"))


def co_winner_components(star: Star) -> DataFrame:
    """Clusters of people linked, transitively, by winning for the same film in the same ceremony.

    One row per winner id with an award: the smallest winner id of its cluster and the cluster size.
    """
    memberships = star["award"].select("winner_id", "film_id", "edition_id")
    return connected_components(memberships, "winner_id", ["film_id", "edition_id"])


def category_span(star: Star) -> DataFrame:
    """Per category name: first and last ceremony year with an award, ceremonies with awards, and awards.

    Shows categories that start late or lapse. Ceremony years come from the
    edition dimension, so ``ceremonies`` counts distinct years.
    """
    f = star_join(star, {"edition": ["year"], "category": ["category"]})
    return f.groupBy("category").agg(
        F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"),
        F.count_distinct("year").alias("ceremonies"), F.count("*").alias("awards"))


CATEGORY_SPAN_SQL = """
SELECT c.category, min(e.year) AS first_year, max(e.year) AS last_year,
       count(DISTINCT e.year)::BIGINT AS ceremonies, count(*)::BIGINT AS awards
FROM award a JOIN edition e ON e.edition_id = a.edition_id JOIN category c ON c.category_id = a.category_id
GROUP BY c.category
"""


def repeat_win_chance(star: Star) -> DataFrame:
    """Per category of the first award: the chance of having won again within so many years.

    This is the Kaplan-Meier estimate, so recent winners count only for the years they have had. One row
    per category and number of years after which someone repeats. Awards are counted per winner and year
    first; a person then has one entry per ceremony at most, however many awards.
    """
    years = star_join(star, {"edition": ["year"], "category": ["category"]}, ["winner_id"]).groupBy("winner_id", "year").agg(
        F.count("*").alias("awards"), F.min_by("category", "award_id").alias("category"))
    years = years.join(star["winner"].select("winner_id"), "winner_id", "left_semi")
    wins = years.groupBy("winner_id").agg(F.sort_array(F.collect_list(F.struct("year", "awards", "category"))).alias("w"))
    second = F.when(F.col("w")[0]["awards"] > 1, F.col("w")[0]["year"]).otherwise(F.get("w", F.lit(1))["year"])
    people = wins.select(F.col("w")[0]["category"].alias("category"), F.col("w")[0]["year"].alias("first"), second.alias("second"))
    newest = years.agg(F.max("year").alias("newest"))
    spans = people.groupBy("category", "first", "second").agg(F.count("*").alias("n")).join(F.broadcast(newest)).groupBy(
        "category", (F.coalesce("second", "newest") - F.col("first")).cast("int").alias("years")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("second").isNotNull(), F.col("n")).otherwise(0)).alias("repeats"))
    by_years = Window.partitionBy("category").orderBy("years")
    at_risk = spans.withColumn("at_risk", F.sum("n").over(by_years.rowsBetween(0, Window.unboundedFollowing))).where("repeats > 0")
    stay = F.collect_list(1 - F.col("repeats") / F.col("at_risk")).over(by_years)
    return at_risk.select("category", "years", "at_risk", "repeats",
                          (1 - F.aggregate(stay, F.lit(1.0), lambda a, x: a * x)).alias("chance"))


REPEAT_WIN_CHANCE_SQL = """
WITH a AS (SELECT a.winner_id, e.year, c.category,
                  row_number() OVER (PARTITION BY a.winner_id ORDER BY e.year, a.award_id) AS k
           FROM award a JOIN winner w ON w.winner_id = a.winner_id JOIN edition e ON e.edition_id = a.edition_id
           JOIN category c ON c.category_id = a.category_id),
     p AS (SELECT f.category, s.year IS NOT NULL AS again, coalesce(s.year, (SELECT max(year) FROM a)) - f.year AS span
           FROM a f LEFT JOIN a s ON s.winner_id = f.winner_id AND s.k = 2 WHERE f.k = 1),
     r AS (SELECT y.category, y.span AS years,
                  (SELECT count(*) FROM p WHERE p.category = y.category AND p.span >= y.span) AS at_risk, y.n AS repeats
           FROM (SELECT category, span, count(*) AS n FROM p WHERE again GROUP BY ALL) y)
SELECT category, years, at_risk, repeats,
       1 - product(1 - repeats / at_risk) OVER (PARTITION BY category ORDER BY years) AS chance
FROM r
"""
