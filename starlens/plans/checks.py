"""Post-load checks and constraint re-verification for the award star."""

from __future__ import annotations

import os
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import trimmed_length
from starlens.operators.joins import FIXED_SIZE_DIMENSIONS, bounded_broadcast
from starlens.operators.quality import check_foreign_key, duplicated_keys
from starlens.sources.star_tables import DIMENSION_KEYS, ID_COLUMNS, STAR_TABLES

Star = dict[str, DataFrame]

# Text length limits of the star, per table and column.
STAR_LENGTH_LIMITS = {
    "category": {"category": 100},
    "film": {"title": 255},
    "winner": {"name": 150, "birthplace": 200, "ethnicity": 50, "religion": 100, "orientation": 50},
}

# Columns the star declares NOT NULL besides ids and natural keys.
STAR_REQUIRED = {"winner": ["ethnicity"],
                 "award": ["winner_id", "film_id", "category_id", "edition_id"]}

# Foreign keys of the fact: (check name, fact column, dimension).
FOREIGN_KEYS = (
    ("award_without_winner", "winner_id", "winner"),
    ("award_without_film", "film_id", "film"),
    ("award_without_category", "category_id", "category"),
    ("award_without_edition", "edition_id", "edition"),
)

EARLIEST_YEAR = 1927
EXPECTED_AWARDS_PER_EDITION = 5


def star_row_counts(star: Star) -> DataFrame:
    """(table_name, total) for the five tables."""
    parts = [star[t].agg(F.count("*").alias("total")).select(F.lit(t).alias("table_name"), "total")
             for t in STAR_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


STAR_ROW_COUNTS_SQL = """
SELECT 'award' AS table_name, count(*)::BIGINT AS total FROM award UNION ALL
SELECT 'category', count(*)::BIGINT FROM category UNION ALL
SELECT 'edition', count(*)::BIGINT FROM edition UNION ALL
SELECT 'film', count(*)::BIGINT FROM film UNION ALL
SELECT 'winner', count(*)::BIGINT FROM winner
"""


def orphan_counts(star: Star) -> DataFrame:
    """(check_name, orphans): awards whose id is NULL or has no row in its dimension; zeros kept."""
    parts = []
    for name, fk, dim in FOREIGN_KEYS:
        key = DIMENSION_KEYS[dim][0]
        parents = star[dim].select(key)
        if dim in ("edition", "category"):
            parents = bounded_broadcast(parents)
        # Counted per id first, so that an id with many awards is one row of the join.
        uses = star["award"].groupBy(fk).agg(F.count("*").alias("uses"))
        orphans = check_foreign_key(uses, parents, fk, key)
        parts.append(orphans.agg(F.coalesce(F.sum("uses"), F.lit(0)).alias("orphans")).select(F.lit(name).alias("check_name"),
                                                                        "orphans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_COUNTS_SQL = """
SELECT 'award_without_winner' AS check_name,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM winner d WHERE d.winner_id = a.winner_id))::BIGINT AS orphans
FROM award a UNION ALL
SELECT 'award_without_film',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM film d WHERE d.film_id = a.film_id))::BIGINT FROM award a
UNION ALL
SELECT 'award_without_category',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM category d WHERE d.category_id = a.category_id))::BIGINT
FROM award a UNION ALL
SELECT 'award_without_edition',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM edition d WHERE d.edition_id = a.edition_id))::BIGINT
FROM award a
"""


def duplicate_award_keys(star: Star) -> DataFrame:
    """(winner_id, category_id, edition_id, occurrences) held by more than one award."""
    return duplicated_keys(star["award"], ["winner_id", "category_id", "edition_id"])


DUPLICATE_AWARD_KEYS_SQL = """
SELECT winner_id, category_id, edition_id, count(*)::BIGINT AS occurrences
FROM award GROUP BY winner_id, category_id, edition_id HAVING count(*) > 1
"""


def winner_null_audit(star: Star) -> DataFrame:
    """One row: winners, winners without religion, winners without orientation."""
    return star["winner"].agg(
        F.count("*").alias("winners"),
        F.count_if(F.col("religion").isNull()).alias("null_religion"),
        F.count_if(F.col("orientation").isNull()).alias("null_orientation"))


WINNER_NULL_AUDIT_SQL = """
SELECT count(*)::BIGINT AS winners, count(*) FILTER (WHERE religion IS NULL)::BIGINT AS null_religion,
       count(*) FILTER (WHERE orientation IS NULL)::BIGINT AS null_orientation
FROM winner
"""


def repeat_winners(star: Star) -> DataFrame:
    """(name, awards) for names, as exact text, with more than one award."""
    # Counted per winner id first, so the join sees one row per person, not one per award.
    per = star["award"].groupBy("winner_id").agg(F.count("*").alias("_n"))
    f = per.join(star["winner"].select("winner_id", "name"), "winner_id")
    g = f.groupBy("name").agg(F.sum("_n").alias("awards"))
    return g.where(F.col("awards") > 1)


REPEAT_WINNERS_SQL = """
SELECT w.name, count(*)::BIGINT AS awards
FROM award a JOIN winner w ON w.winner_id = a.winner_id
GROUP BY w.name HAVING count(*) > 1
"""


def awards_per_category(star: Star) -> DataFrame:
    """(category, awards) for category names with awards."""
    cat = bounded_broadcast(star["category"].select("category_id", "category"))
    f = star["award"].select("category_id").join(cat, "category_id")
    return f.groupBy("category").agg(F.count("*").alias("awards")).orderBy(F.col("awards").desc(), "category")


AWARDS_PER_CATEGORY_SQL = """
SELECT c.category, count(*)::BIGINT AS awards
FROM award a JOIN category c ON c.category_id = a.category_id GROUP BY c.category
"""


def winners_by_ethnicity(star: Star) -> DataFrame:
    """(ethnicity, total): people per exact ethnicity value."""
    return star["winner"].groupBy("ethnicity").agg(F.count("*").alias("total")) \
        .orderBy(F.col("total").desc(), "ethnicity")


WINNERS_BY_ETHNICITY_SQL = "SELECT ethnicity, count(*)::BIGINT AS total FROM winner GROUP BY ethnicity"


def irregular_editions(star: Star, expected: int = EXPECTED_AWARDS_PER_EDITION) -> DataFrame:
    """(year, awards) for ceremony years whose award count is not ``expected``."""
    ed = bounded_broadcast(star["edition"].select("edition_id", "year"))
    f = star["award"].select("edition_id").join(ed, "edition_id")
    g = f.groupBy(F.col("year").cast("int").alias("year")).agg(F.count("*").alias("awards"))
    return g.where(F.col("awards") != expected).orderBy("year")


IRREGULAR_EDITIONS_SQL = """
SELECT e.year, count(*)::BIGINT AS awards
FROM award a JOIN edition e ON e.edition_id = a.edition_id GROUP BY e.year HAVING count(*) <> 5
"""


def post_load_checks(star: Star, expected: int = EXPECTED_AWARDS_PER_EDITION) -> DataFrame:
    """(check, value): one summary number for each post-load check, sixteen rows."""
    def count_rows(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count("*").alias("value")).select(F.lit(name).alias("check"), "value")

    parts = [
        star_row_counts(star).select(F.concat(F.lit("rows_"), "table_name").alias("check"),
                                     F.col("total").alias("value")),
        orphan_counts(star).select(F.col("check_name").alias("check"), F.col("orphans").alias("value")),
        count_rows(duplicate_award_keys(star), "duplicate_award_keys"),
        winner_null_audit(star).select(F.explode(F.array(
            F.struct(F.lit("null_religion").alias("check"), F.col("null_religion").alias("value")),
            F.struct(F.lit("null_orientation").alias("check"), F.col("null_orientation").alias("value")),
        )).alias("c")).select("c.check", "c.value"),
        count_rows(repeat_winners(star), "repeat_winners"),
        count_rows(awards_per_category(star), "categories_with_awards"),
        count_rows(winners_by_ethnicity(star), "ethnicity_values"),
        count_rows(irregular_editions(star, expected), "irregular_editions"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


POST_LOAD_CHECKS_SQL = """
SELECT 'rows_' || table_name AS "check", total AS value FROM (""" + STAR_ROW_COUNTS_SQL + """) t
UNION ALL SELECT check_name, orphans FROM (""" + ORPHAN_COUNTS_SQL + """) t
UNION ALL SELECT 'duplicate_award_keys', count(*)::BIGINT FROM (""" + DUPLICATE_AWARD_KEYS_SQL + """) t
UNION ALL SELECT 'null_religion', null_religion FROM (""" + WINNER_NULL_AUDIT_SQL + """) t
UNION ALL SELECT 'null_orientation', null_orientation FROM (""" + WINNER_NULL_AUDIT_SQL + """) t
UNION ALL SELECT 'repeat_winners', count(*)::BIGINT FROM (""" + REPEAT_WINNERS_SQL + """) t
UNION ALL SELECT 'categories_with_awards', count(*)::BIGINT FROM (""" + AWARDS_PER_CATEGORY_SQL + """) t
UNION ALL SELECT 'ethnicity_values', count(*)::BIGINT FROM (""" + WINNERS_BY_ETHNICITY_SQL + """) t
UNION ALL SELECT 'irregular_editions', count(*)::BIGINT FROM (""" + IRREGULAR_EDITIONS_SQL + """) t
"""


def _violations_sql() -> str:
    ids = {"edition": "edition_id", "category": "category_id", "film": "film_id", "winner": "winner_id",
           "award": "award_id"}
    natural = {"edition": "year", "category": "category", "film": "title", "winner": "name"}
    parts = []
    for t, i in ids.items():
        parts.append(f"SELECT '{t}' AS table_name, 'null_id' AS rule, {i} AS row_id FROM {t} WHERE {i} IS NULL")
        parts.append(f"SELECT '{t}', 'duplicate_id', {i} FROM {t} WHERE {i} IN "
                     f"(SELECT {i} FROM {t} WHERE {i} IS NOT NULL GROUP BY {i} HAVING count(*) > 1)")
        if t in natural:
            k = natural[t]
            parts.append(f"SELECT '{t}', 'null_natural_key', {i} FROM {t} WHERE {k} IS NULL")
            parts.append(f"SELECT '{t}', 'duplicate_natural_key', {i} FROM {t} WHERE {k} IN "
                         f"(SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)")
        if t in STAR_REQUIRED:
            cond = " OR ".join(f"{c} IS NULL" for c in STAR_REQUIRED[t])
            parts.append(f"SELECT '{t}', 'null_required', {i} FROM {t} WHERE {cond}")
        if t in STAR_LENGTH_LIMITS:
            cond = " OR ".join(f"coalesce(length(rtrim({c})) > {n}, false)"
                               for c, n in STAR_LENGTH_LIMITS[t].items())
            parts.append(f"SELECT '{t}', 'too_long', {i} FROM {t} WHERE {cond}")
    parts.append("SELECT 'edition', 'year_before_1927', edition_id FROM edition WHERE year < 1927")
    parts.append("SELECT 'award', 'duplicate_award_key', a.award_id FROM award a JOIN "
                 "(SELECT winner_id, category_id, edition_id FROM award GROUP BY ALL HAVING count(*) > 1) d "
                 "ON a.winner_id IS NOT DISTINCT FROM d.winner_id AND a.category_id IS NOT DISTINCT FROM "
                 "d.category_id AND a.edition_id IS NOT DISTINCT FROM d.edition_id")
    missing = " OR ".join(f"NOT EXISTS (SELECT 1 FROM {d} p WHERE p.{fk} = a.{fk})"
                          for _, fk, d in FOREIGN_KEYS)
    parts.append(f"SELECT 'award', 'missing_parent', a.award_id FROM award a WHERE {missing}")
    return "\nUNION ALL\n".join(parts)


STAR_CONSTRAINT_VIOLATIONS_SQL = _violations_sql()


class StarCheckFailed(RuntimeError):
    """Raised when a post-load check finds orphans or duplicate award keys."""


def run_post_load_checks(star: Star, report_path: str, expected: int = EXPECTED_AWARDS_PER_EDITION,
                         raise_on_failure: bool = True) -> tuple[DataFrame, bool]:
    """Write the check report as a table, read it back and flag the run as failed on
    orphans or duplicate award keys. The flag is stored beside the report, as ``<report_path>-failed``."""
    post_load_checks(star, expected).write.mode("overwrite").parquet(report_path)
    report = star["award"].sparkSession.read.parquet(report_path)
    failing = ["award_without_winner", "award_without_film", "award_without_category",
               "award_without_edition", "duplicate_award_keys"]
    bad = report.where(F.col("check").isin(failing) & (F.col("value") != 0)).count()
    flag = report.sparkSession.createDataFrame([(bool(bad),)], "failed boolean")
    flag.coalesce(1).write.mode("overwrite").parquet(f"{os.fspath(report_path)}-failed")
    if bad and raise_on_failure:
        raise StarCheckFailed(f"{bad} integrity checks failed; report at {os.fspath(report_path)}")
    return report, bool(bad)


AWARD_KEY = ["winner_id", "category_id", "edition_id"]


def _unique_keys(table: str) -> dict[str, list[str]]:
    """The rule that a repeated key breaks, and its columns, for every key of ``table``."""
    keys = {"duplicate_id": [ID_COLUMNS[table]]}
    if table in DIMENSION_KEYS:
        return keys | {"duplicate_natural_key": [DIMENSION_KEYS[table][1]]}
    return keys | {"duplicate_award_key": AWARD_KEY}


#: Rows whose keys one task holds in memory at most.
TASK_ROWS = 200_000


def _tasks(stars: list[Star]) -> dict[str, int]:
    """How many tasks the keys of each table are dealt to, so that their memory does not grow with the table."""
    totals = Counter()
    for table, total in reduce(DataFrame.unionByName, [star_row_counts(star) for star in stars]).collect():
        totals[table] += total
    return {t: 1 + totals[t] // TASK_ROWS for t in STAR_TABLES}


def _repeated(new: DataFrame, stored: DataFrame | None, keys: list[str], nulls: bool, tasks: int) -> DataFrame:
    """Keys of ``new`` rows that another new or stored row holds as well; with ``nulls``, nulls count as one value.

    Keys hardly repeat, so they are dealt by key first: grouped where they are read, a large file's
    keys would all be in the memory of the task that reads it.
    """
    held = new.select(*keys, F.lit(1).alias("_new"))
    if stored is not None:
        held = held.unionByName(stored.select(*keys, F.lit(0).alias("_new")))
    held = held if nulls else held.where(~_any_null_of(keys))
    counts = held.repartition(tasks, *keys).groupBy(*keys).agg(F.sum("_new").alias("_new"), F.count("*").alias("_rows"))
    return counts.where("_new > 0 AND _rows > 1").select(*keys)


def _lost_parents(award: DataFrame, stars: list[Star], fk: str, dim: str, tasks: int) -> DataFrame:
    """The distinct ids in ``fk`` that no ``dim`` row of ``stars`` has.

    Ids of a dimension that grows with the data are dealt out first, so that one file's don't all fill the memory of a
    task. Those of a small one are few wherever they are read, and only they are shuffled.
    """
    dealt = award if dim in FIXED_SIZE_DIMENSIONS else award.repartition(tasks, "award_id")
    lost = dealt.select(fk).where(F.col(fk).isNotNull()).distinct()
    for star in stars:
        parents = star[dim].select(F.col(DIMENSION_KEYS[dim][0]).alias("_parent"))
        lost = lost.join(parents, F.col(fk) == F.col("_parent"), "left_anti")
    return lost


def _violations(new: Star, stored: Star | None) -> DataFrame:
    """(table_name, rule, row_id) for every rule that rows of ``new`` break, alone or beside the stored ones.

    Repeated keys and lost parents are counted first. A sound star has none, and then its tables
    are not joined with them.
    """
    stars = [new] if stored is None else [stored, new]
    tasks = _tasks(stars)
    broken = {(t, rule): _repeated(new[t], stored and stored[t], keys, stored is None and rule == "duplicate_award_key", tasks[t])
              for t in STAR_TABLES for rule, keys in _unique_keys(t).items()}
    broken |= {("award", fk): _lost_parents(new["award"], stars, fk, dim, tasks["award"]) for _, fk, dim in FOREIGN_KEYS}
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count("*").alias("n")).select(F.lit(t).alias("t"), F.lit(rule).alias("rule"), "n")
        for (t, rule), df in broken.items()])
    found = {(r.t, r.rule) for r in counts.collect() if r.n}

    parts = [row_rule_violations(new[t], t) for t in STAR_TABLES]
    for t in STAR_TABLES:
        for rule, keys in _unique_keys(t).items():
            if (t, rule) in found:
                dup = broken[t, rule].select(*[F.col(k).alias(f"_dup_{k}") for k in keys])
                rows = new[t].join(dup, [F.col(k).eqNullSafe(F.col(f"_dup_{k}")) for k in keys], "left_semi")
                parts.append(_violation_rows(rows, t, rule))
    orphans = awards_without_parent(
        new["award"], {fk: broken["award", fk] for _, fk, _ in FOREIGN_KEYS if ("award", fk) in found})
    return reduce(DataFrame.unionByName, [*parts, _violation_rows(orphans, "award", "missing_parent")])


def _violation_rows(rows: DataFrame, table: str, rule: str) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                       F.col(ID_COLUMNS[table]).cast("long").alias("row_id"))


def star_constraint_violations(star: Star) -> DataFrame:
    """(table_name, rule, row_id) for every broken star constraint; empty on a sound star."""
    return _violations(star, None)


def awards_without_parent(award: DataFrame, lost: dict[str, DataFrame]) -> DataFrame:
    """Awards that miss an id, or hold one of the ``lost`` ids of that column."""
    flagged, broken = award.select("award_id", *[fk for _, fk, _ in FOREIGN_KEYS]), F.lit(False)
    for _, fk, _ in FOREIGN_KEYS:
        broken = broken | F.col(fk).isNull()
        if fk in lost:
            flagged = flagged.join(lost[fk].select(F.col(fk).alias(f"_lost_{fk}")), F.col(fk) == F.col(f"_lost_{fk}"), "left")
            broken = broken | F.col(f"_lost_{fk}").isNotNull()
    return flagged.where(broken)


def _row_rules(table: str) -> list[tuple[str, F.Column]]:
    """(rule, broken) conditions that each row of ``table`` can be judged on alone."""
    id_col = "award_id" if table == "award" else DIMENSION_KEYS[table][0]
    rules = [("null_id", F.col(id_col).isNull())]
    if table in DIMENSION_KEYS:
        rules.append(("null_natural_key", F.col(DIMENSION_KEYS[table][1]).isNull()))
    if table in STAR_REQUIRED:
        rules.append(("null_required", _any_null_of(STAR_REQUIRED[table])))
    if table == "edition":
        rules.append(("year_before_1927", F.coalesce(F.col("year") < EARLIEST_YEAR, F.lit(False))))
    if table in STAR_LENGTH_LIMITS:
        cond = F.lit(False)
        for c, n in STAR_LENGTH_LIMITS[table].items():
            cond = cond | F.coalesce(trimmed_length(c) > n, F.lit(False))
        rules.append(("too_long", cond))
    return rules


def row_rule_violations(df: DataFrame, table: str) -> DataFrame:
    """(table_name, rule, row_id) for the per-row rules, all judged in one pass over the table."""
    id_col = "award_id" if table == "award" else DIMENSION_KEYS[table][0]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in _row_rules(table)]))
    return df.select(F.lit(table).alias("table_name"), F.explode(broken).alias("rule"),
                     F.col(id_col).cast("long").alias("row_id"))


def new_row_violations(stored: Star, new: Star) -> DataFrame:
    """(table_name, rule, row_id) for rules that rows about to be appended would break.

    Row rules run on the new rows only, in one pass per table. Keys must be unique among the new rows and
    differ from the stored ones, and award ids must resolve in the stored or the new dimension. The
    stored rows themselves are not re-verified.
    """
    return _violations(new, stored)


def _any_null_of(cols) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond
