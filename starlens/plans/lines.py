"""Questions about a delivered batch of award lines: reading, cleaning,
validity, profiling and audits.

Every function takes the landed lines (``src_row``, ``src_file``,
``received_at`` and ten text columns) and returns a lazy DataFrame. Profiles
compute all their columns in one aggregation over one scan. SQL beside a
function states the same result over a view named ``award_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import (
    MISSING_TOKENS, ORIENTATION_PLACEHOLDER, name_normal_form)
from starlens.operators.clean import clean_award_lines
from starlens.operators.rules import (
    AWARD_LINE_RULES, REASONS, LineRules, quarantine_lines, valid_lines)
from starlens.operators import profile
from starlens.operators.sequence import exclusive_running_max
from starlens.sources.award_lines import DATA_COLUMNS, read_award_lines, read_award_lines_with_lineage

CATEGORICAL_COLUMNS = ("category", "race_ethnicity", "sexual_orientation", "religion")
CARDINALITY_COLUMNS = ("category", "movie", "name")


# --------------------------------------------------------------------------- read, clean, validate

def read_award_file(lines: DataFrame) -> DataFrame:
    """Every line as text, missing-value tokens turned into NULL, ``src_row`` kept."""
    return read_award_lines(lines)


def _tokens_sql() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in ("",) + MISSING_TOKENS)


READ_AWARD_FILE_SQL = "SELECT src_row, " + ", ".join(
    f"CASE WHEN {c} IN ({_tokens_sql()}) THEN NULL ELSE {c} END AS {c}" for c in DATA_COLUMNS
) + " FROM award_rows"


def clean_award_rows(lines: DataFrame) -> DataFrame:
    """Typed lines: the orientation placeholder, unreadable years and dates become NULL."""
    return clean_award_lines(read_award_lines(lines))


_INT_SQL = ("CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.0+)?') "
            "THEN TRY_CAST(regexp_extract({c}, '^(-?[0-9]+)', 1) AS INTEGER) END")
_DATE_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
             "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")

CLEAN_AWARD_ROWS_SQL = f"""
SELECT src_row, name, {_INT_SQL.format(c='birth_year')} AS birth_year,
       {_DATE_SQL.format(c='birth_date')} AS birth_date, birthplace, race_ethnicity, religion,
       NULLIF(sexual_orientation, 'Na') AS sexual_orientation,
       {_INT_SQL.format(c='year_edition')} AS year_edition, category, movie
FROM ({READ_AWARD_FILE_SQL}) r
"""

_PASSES_SQL = """
name IS NOT NULL AND race_ethnicity IS NOT NULL AND year_edition IS NOT NULL AND category IS NOT NULL
AND movie IS NOT NULL AND year_edition >= 1927
AND coalesce(length(rtrim(name)) <= 150, true) AND coalesce(length(rtrim(birthplace)) <= 200, true)
AND coalesce(length(rtrim(race_ethnicity)) <= 50, true) AND coalesce(length(rtrim(religion)) <= 100, true)
AND coalesce(length(rtrim(sexual_orientation)) <= 50, true) AND coalesce(length(rtrim(category)) <= 100, true)
AND coalesce(length(rtrim(movie)) <= 255, true)
"""


def valid_award_rows(lines: DataFrame, rules: LineRules = AWARD_LINE_RULES) -> DataFrame:
    """Lines meeting every star rule, the lowest ``src_row`` per (name, category, year)."""
    return valid_lines(clean_award_rows(lines), rules)


VALID_AWARD_ROWS_SQL = f"""
SELECT * FROM ({CLEAN_AWARD_ROWS_SQL}) c
WHERE {_PASSES_SQL}
QUALIFY row_number() OVER (PARTITION BY name, category, year_edition ORDER BY src_row) = 1
"""


def quarantine_award_rows(lines: DataFrame, rules: LineRules = AWARD_LINE_RULES) -> DataFrame:
    """(src_row, reason) for every line the load leaves out, with the first rule it breaks."""
    return quarantine_lines(clean_award_rows(lines), rules)


QUARANTINE_AWARD_ROWS_SQL = f"""
SELECT src_row, reason FROM (
  SELECT src_row,
         CASE WHEN name IS NULL OR race_ethnicity IS NULL OR year_edition IS NULL OR category IS NULL
                   OR movie IS NULL THEN 'missing_required'
              WHEN year_edition < 1927 THEN 'year_before_1927'
              WHEN NOT ({_PASSES_SQL}) THEN 'too_long'
              WHEN src_row NOT IN (SELECT src_row FROM ({VALID_AWARD_ROWS_SQL}) v) THEN 'duplicate_key'
         END AS reason
  FROM ({CLEAN_AWARD_ROWS_SQL}) c) q
WHERE reason IS NOT NULL
"""


def file_load_audit(lines: DataFrame, rules: LineRules = AWARD_LINE_RULES) -> DataFrame:
    """Per delivered file: lines, accepted lines and rejected lines by reason.

    One scan: lines are counted per (file, first broken rule, business key)
    with the first ``src_row`` of each; a key's first line over all files is
    found by a partial aggregation, joined back (at most one row per key and
    file, so a key repeated in every file stays a small join), and the
    counts are summed per file. No line-sized join is needed.
    """
    clean = clean_award_lines(read_award_lines_with_lineage(lines))
    key = list(rules.key)
    tagged = clean.select("src_file", "received_at", rules.order, *key, rules.first_broken().alias("rule"))
    per = tagged.groupBy("src_file", "rule", *key).agg(
        F.count("*").alias("_c"), F.min(rules.order).alias("_m"), F.min("received_at").alias("_r"))
    passing = per.where(F.col("rule").isNull())
    firsts = passing.groupBy(*key).agg(F.min("_m").alias("_first"))
    kept = passing.join(firsts, key).where(F.col("_m") == F.col("_first")).select(
        "src_file", F.lit(1).cast("long").alias("_kept"))
    stats = per.groupBy("src_file").agg(
        F.min("_r").alias("received_at"), F.sum("_c").alias("lines"),
        F.sum(F.when(F.col("rule").isNull(), F.col("_c")).otherwise(0)).alias("_passing"),
        *[F.sum(F.when(F.col("rule") == r, F.col("_c")).otherwise(0)).alias(r)
          for r in REASONS if r != "duplicate_key"])
    valid = kept.groupBy("src_file").agg(F.sum("_kept").alias("valid"))
    out = stats.join(valid, "src_file", "left").fillna(0, ["valid"])
    return out.select("src_file", "received_at", "lines", "valid", *[r for r in REASONS if r != "duplicate_key"],
                      (F.col("_passing") - F.col("valid")).alias("duplicate_key"))


FILE_LOAD_AUDIT_SQL = f"""
SELECT l.src_file, min(l.received_at) AS received_at, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE q.reason IS NULL)::BIGINT AS valid,
       count(*) FILTER (WHERE q.reason = 'missing_required')::BIGINT AS missing_required,
       count(*) FILTER (WHERE q.reason = 'year_before_1927')::BIGINT AS year_before_1927,
       count(*) FILTER (WHERE q.reason = 'too_long')::BIGINT AS too_long,
       count(*) FILTER (WHERE q.reason = 'duplicate_key')::BIGINT AS duplicate_key
FROM award_rows l LEFT JOIN ({QUARANTINE_AWARD_ROWS_SQL}) q ON q.src_row = l.src_row
GROUP BY l.src_file
"""


# --------------------------------------------------------------------------- profiles

def table_shape(lines: DataFrame) -> DataFrame:
    """(rows, columns): lines delivered, repeats included, and the ten data columns."""
    return profile.table_shape(lines, DATA_COLUMNS)


TABLE_SHAPE_SQL = "SELECT count(*)::BIGINT AS rows, 10 AS columns FROM award_rows"


def schema_profile(lines: DataFrame) -> DataFrame:
    """(column_name, position, data_type, non_null) for the ten cleaned columns."""
    return profile.schema_profile(clean_award_rows(lines), DATA_COLUMNS)


_CLEAN_TYPES = {"birth_year": "int", "year_edition": "int", "birth_date": "date"}

SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{_CLEAN_TYPES.get(c, 'string')}' AS data_type, "
    f"count({c})::BIGINT AS non_null FROM ({CLEAN_AWARD_ROWS_SQL}) c" for i, c in enumerate(DATA_COLUMNS))


def null_profile_raw(lines: DataFrame) -> DataFrame:
    """(column_name, nulls, pct) as read; pct rounded to one decimal, halves to even."""
    return profile.null_profile(read_award_lines(lines), DATA_COLUMNS)


def null_profile_clean(lines: DataFrame) -> DataFrame:
    """(column_name, nulls, pct) after cleaning, showing what cleaning turned into NULL."""
    return profile.null_profile(clean_award_rows(lines), DATA_COLUMNS)


def _null_profile_sql(source: str) -> str:
    parts = []
    for c in DATA_COLUMNS:
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
            f"CASE WHEN count(*) > 0 THEN round_even(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 1)"
            f"::DOUBLE END AS pct FROM ({source}) s")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_RAW_SQL = _null_profile_sql(READ_AWARD_FILE_SQL)
NULL_PROFILE_CLEAN_SQL = _null_profile_sql(CLEAN_AWARD_ROWS_SQL)


def orientation_values_first_seen(lines: DataFrame) -> DataFrame:
    """Distinct orientation values as read, NULL included, numbered by first appearance."""
    return profile.first_seen_values(read_award_lines(lines), "sexual_orientation")


ORIENTATION_VALUES_FIRST_SEEN_SQL = f"""
SELECT value, first_src_row, CAST(row_number() OVER (ORDER BY first_src_row) AS INTEGER) AS rank
FROM (SELECT sexual_orientation AS value, min(src_row) AS first_src_row
      FROM ({READ_AWARD_FILE_SQL}) r GROUP BY sexual_orientation) t
"""


def placeholder_count(lines: DataFrame, token: str = ORIENTATION_PLACEHOLDER) -> DataFrame:
    """(na_rows): lines whose orientation is exactly the placeholder."""
    return profile.sentinel_count(read_award_lines(lines), "sexual_orientation", token, "na_rows")


PLACEHOLDER_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE sexual_orientation = 'Na')::BIGINT AS na_rows FROM ({READ_AWARD_FILE_SQL}) r
"""


def value_frequencies(lines: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """(column_name, value, lines) for every value of the categorical columns, NULL as its own value."""
    return profile.value_counts(read_award_lines(lines), columns, "lines")


VALUE_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS lines "
    f"FROM ({READ_AWARD_FILE_SQL}) r GROUP BY {c}" for c in CATEGORICAL_COLUMNS)


def detect_column_formats(lines: DataFrame) -> DataFrame:
    """How the values of every delivered column read: as numbers, as dates of a format, or as text only."""
    return profile.column_formats(read_award_file(lines), DATA_COLUMNS)


DETECT_COLUMN_FORMATS_SQL = f"""
WITH long AS (UNPIVOT (SELECT * EXCLUDE (src_row) FROM ({READ_AWARD_FILE_SQL}) r)
              ON {", ".join(DATA_COLUMNS)} INTO NAME column_name VALUE v),
     reads AS (SELECT column_name, [
         regexp_full_match(v, '-?[0-9]+'), regexp_full_match(v, '-?[0-9]+(\\.[0-9]+)?'),
         regexp_full_match(v, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL,
         regexp_full_match(v, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime(v, '%m/%d/%Y') IS NOT NULL,
         regexp_full_match(v, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime(v, '%d/%m/%Y') IS NOT NULL] AS fit
         FROM long),
     fits AS (SELECT column_name, unnest(range(1, 7)) AS place, unnest(list_append(fit, NOT list_contains(fit, true))) AS fits
              FROM reads),
     counts AS (SELECT column_name, place, count(*) FILTER (WHERE fits) AS fits, count(*) FILTER (WHERE NOT fits) AS misfits
                FROM fits GROUP BY ALL)
SELECT column_name, ['integer', 'decimal', 'yyyy-m-d', 'm/d/yyyy', 'd/m/yyyy', 'text'][place] AS format, fits, misfits,
       row_number() OVER (PARTITION BY column_name ORDER BY fits DESC, place) = 1 AS chosen
FROM counts WHERE fits > 0
"""


def edition_year_frequencies(lines: DataFrame) -> DataFrame:
    """(year_edition, lines) per non-null cleaned ceremony year."""
    clean = clean_award_rows(lines)
    return clean.where(F.col("year_edition").isNotNull()).groupBy("year_edition") \
        .agg(F.count("*").alias("lines")).orderBy("year_edition")


EDITION_YEAR_FREQUENCIES_SQL = f"""
SELECT year_edition, count(*)::BIGINT AS lines FROM ({CLEAN_AWARD_ROWS_SQL}) c
WHERE year_edition IS NOT NULL GROUP BY year_edition
"""


def edition_year_range(lines: DataFrame) -> DataFrame:
    """(min_year, max_year) over the cleaned ceremony years."""
    return profile.value_range(clean_award_rows(lines), "year_edition", "min_year", "max_year")


EDITION_YEAR_RANGE_SQL = f"""
SELECT min(year_edition) AS min_year, max(year_edition) AS max_year FROM ({CLEAN_AWARD_ROWS_SQL}) c
"""


def column_cardinalities(lines: DataFrame, columns=CARDINALITY_COLUMNS) -> DataFrame:
    """(column_name, distinct_values): exact distinct non-null values per column.

    The columns are unpivoted and reduced to distinct (column, value) pairs,
    partially before the shuffle, then counted per column.
    """
    return profile.cardinalities(read_award_lines(lines), columns)


COLUMN_CARDINALITIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS distinct_values "
    f"FROM ({READ_AWARD_FILE_SQL}) r" for c in CARDINALITY_COLUMNS)


def repeated_names(lines: DataFrame) -> DataFrame:
    """(name, lines) for non-null names on more than one line."""
    return profile.repeated_values(read_award_lines(lines), "name", "lines")


REPEATED_NAMES_SQL = f"""
SELECT name, count(*)::BIGINT AS lines FROM ({READ_AWARD_FILE_SQL}) r
WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
"""


def birth_year_summary(lines: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, minimum, interpolated quartiles and maximum of birth year.

    The quartiles use the exact ``percentile`` over (value, frequency) pairs,
    reduced per distinct year first, so its buffer holds one entry per
    distinct birth year rather than one per line.
    """
    return profile.numeric_summary(clean_award_rows(lines), "birth_year")


BIRTH_YEAR_SUMMARY_SQL = f"""
SELECT count(birth_year)::BIGINT AS n, avg(birth_year) AS mean, stddev_samp(birth_year) AS stddev,
       min(birth_year)::DOUBLE AS min, quantile_cont(birth_year, 0.25) AS q1,
       quantile_cont(birth_year, 0.5) AS median, quantile_cont(birth_year, 0.75) AS q3,
       max(birth_year)::DOUBLE AS max
FROM ({CLEAN_AWARD_ROWS_SQL}) c WHERE birth_year IS NOT NULL
"""


def lines_per_decade(lines: DataFrame) -> DataFrame:
    """(decade, lines): lines with a name per ceremony decade; decades with no named line show 0."""
    return profile.bucket_counts(clean_award_rows(lines), "year_edition", "name", count_name="lines") \
        .orderBy("decade")


LINES_PER_DECADE_SQL = f"""
SELECT CAST(year_edition - year_edition % 10 AS INTEGER) AS decade, count(name)::BIGINT AS lines
FROM ({CLEAN_AWARD_ROWS_SQL}) c WHERE year_edition IS NOT NULL GROUP BY 1
"""


def first_rows(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lines with the lowest ``src_row``, as read (a top-n, not a sort of the file)."""
    return profile.head_rows(read_award_lines(lines), n)


FIRST_ROWS_SQL = f"SELECT * FROM ({READ_AWARD_FILE_SQL}) r ORDER BY src_row LIMIT 5"


def unparseable_birth_dates(lines: DataFrame) -> DataFrame:
    """(src_row, birth_date_text): dates present as text that cleaning could not read."""
    read = read_award_lines(lines).select("src_row", F.col("birth_date").alias("birth_date_text"))
    clean = clean_award_lines(read.withColumn("birth_date", F.col("birth_date_text"))
                              .withColumn("sexual_orientation", F.lit(None).cast("string"))
                              .withColumn("birth_year", F.lit(None).cast("string"))
                              .withColumn("year_edition", F.lit(None).cast("string")))
    return clean.where(F.col("birth_date_text").isNotNull() & F.col("birth_date").isNull()) \
        .select("src_row", "birth_date_text")


UNPARSEABLE_BIRTH_DATES_SQL = f"""
SELECT r.src_row, r.birth_date AS birth_date_text
FROM ({READ_AWARD_FILE_SQL}) r JOIN ({CLEAN_AWARD_ROWS_SQL}) c ON c.src_row = r.src_row
WHERE r.birth_date IS NOT NULL AND c.birth_date IS NULL
"""


def conflicting_person_records(lines: DataFrame) -> DataFrame:
    """Names whose lines disagree on birth year or birthplace, with the line a load keeps.

    Equal records of a person are counted first, so that distinct values are only sought among those few.
    """
    clean = clean_award_rows(lines).where(F.col("name").isNotNull())
    records = clean.groupBy("name", "birth_year", "birthplace").agg(F.count("*").alias("_lines"), F.min("src_row").alias("_first"))
    g = records.groupBy("name").agg(
        F.sum("_lines").alias("lines"), F.count_distinct("birth_year").alias("birth_years"),
        F.count_distinct("birthplace").alias("birthplaces"), F.min("_first").alias("kept_src_row"))
    return g.where((F.col("birth_years") > 1) | (F.col("birthplaces") > 1))


CONFLICTING_PERSON_RECORDS_SQL = f"""
SELECT name, count(*)::BIGINT AS lines, count(DISTINCT birth_year)::BIGINT AS birth_years,
       count(DISTINCT birthplace)::BIGINT AS birthplaces, min(src_row) AS kept_src_row
FROM ({CLEAN_AWARD_ROWS_SQL}) c WHERE name IS NOT NULL
GROUP BY name HAVING count(DISTINCT birth_year) > 1 OR count(DISTINCT birthplace) > 1
"""


DRIFT_COLUMNS = {"birth_year": "birth_year", "birthplace": "birthplace", "ethnicity": "race_ethnicity"}


def person_lines(lines: DataFrame, rules: LineRules = AWARD_LINE_RULES) -> DataFrame:
    """Cleaned lines that may speak for a person: valid ones, and those that only repeat an award."""
    return clean_award_rows(lines).where(rules.first_broken().isNull())


def winner_attribute_drift(lines: DataFrame) -> DataFrame:
    """Birth years, birthplaces and ethnicities of later lines that a load drops for the first line's.

    One row per name, attribute and differing value. Lines are counted per value before they meet the
    kept ones, so a name on many lines brings few rows to the join.
    """
    people = person_lines(lines).select("name", "src_row", *[
        F.col(c).cast("string").alias(k) for k, c in DRIFT_COLUMNS.items()])
    kept = people.groupBy("name").agg(F.min("src_row").alias("kept_src_row"),
                                      F.min_by(F.struct(*DRIFT_COLUMNS), "src_row").alias("kept"))
    values = people.unpivot("name", list(DRIFT_COLUMNS), "column_name", "later_value").where("later_value IS NOT NULL")
    kept_value = F.coalesce(*[F.when(F.col("column_name") == k, F.col("kept")[k]) for k in DRIFT_COLUMNS])
    return (values.groupBy("name", "column_name", "later_value").agg(F.count("*").alias("lines"))
            .join(kept, "name").withColumn("kept_value", kept_value)
            .where(~F.col("kept_value").eqNullSafe(F.col("later_value")))
            .select("name", "column_name", "kept_value", "later_value", "lines", "kept_src_row"))


WINNER_ATTRIBUTE_DRIFT_SQL = f"""
WITH p AS (SELECT * FROM ({CLEAN_AWARD_ROWS_SQL}) c WHERE {_PASSES_SQL}),
     v AS (""" + " UNION ALL ".join(
    f"SELECT name, src_row, '{k}' AS column_name, {c}::VARCHAR AS value FROM p" for k, c in DRIFT_COLUMNS.items()) + """),
     f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY name, column_name ORDER BY src_row) = 1)
SELECT v.name, v.column_name, f.value AS kept_value, v.value AS later_value, count(*)::BIGINT AS lines,
       f.src_row AS kept_src_row
FROM v JOIN f ON f.name = v.name AND f.column_name = v.column_name
WHERE v.value IS NOT NULL AND v.value IS DISTINCT FROM f.value
GROUP BY ALL
"""


# Winner attributes and the line columns that deliver them.
WINNER_ATTRIBUTES = {"birth_year": "birth_year", "birth_date": "birth_date", "birthplace": "birthplace",
                     "ethnicity": "race_ethnicity", "religion": "religion", "orientation": "sexual_orientation"}


def updated_winners(lines: DataFrame, winners: DataFrame) -> DataFrame:
    """Every stored winner with the newest delivered attributes, and ``changes``: one entry per replaced value.

    The newest value of an attribute is the non-null one with the highest ``src_row``. Missing values
    erase nothing, and names that are not stored add nothing.
    """
    newest = person_lines(lines).groupBy("name").agg(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct("src_row", F.col(c).alias("value")))).alias(f"new_{k}")
        for k, c in WINNER_ATTRIBUTES.items()])
    both = winners.join(newest, "name", "left")
    changes = [F.when(F.col(f"new_{k}").isNotNull() & ~F.col(k).eqNullSafe(F.col(f"new_{k}.value")), F.struct(
        F.lit(k).alias("column_name"), F.col(k).cast("string").alias("old_value"),
        F.col(f"new_{k}.value").cast("string").alias("new_value"), F.col(f"new_{k}.src_row").alias("src_row")))
        for k in WINNER_ATTRIBUTES]
    return both.select(*[F.coalesce(f"new_{c}.value", c).alias(c) if c in WINNER_ATTRIBUTES else F.col(c)
                         for c in winners.columns], F.array_compact(F.array(*changes)).alias("changes"))


UPDATE_STORED_WINNERS_SQL = f"""
WITH p AS (SELECT * FROM ({CLEAN_AWARD_ROWS_SQL}) c WHERE {_PASSES_SQL}),
     n AS (""" + " UNION ALL ".join(
    f"SELECT name, '{k}' AS column_name, arg_max({c}::VARCHAR, src_row) AS new_value, max(src_row) AS src_row "
    f"FROM p WHERE {c} IS NOT NULL GROUP BY name" for k, c in WINNER_ATTRIBUTES.items()) + """),
     w AS (""" + " UNION ALL ".join(
    f"SELECT winner_id, name, '{k}' AS column_name, {k}::VARCHAR AS old_value FROM winner" for k in WINNER_ATTRIBUTES) + """)
SELECT w.winner_id, w.column_name, w.old_value, n.new_value, n.src_row
FROM w JOIN n ON n.name = w.name AND n.column_name = w.column_name
WHERE w.old_value IS DISTINCT FROM n.new_value
"""


def name_spelling_variants(lines: DataFrame) -> DataFrame:
    """Names that differ only in case, spacing or Unicode form, grouped by their normal form.

    Lines are first reduced to distinct spellings with their counts, so the
    normalising UDF runs once per spelling, not once per line.
    """
    spellings = read_award_lines(lines).where(F.col("name").isNotNull()).groupBy("name") \
        .agg(F.count("*").alias("_lines"))
    normal = spellings.withColumn("normal_form", name_normal_form(F.col("name")))
    g = normal.groupBy("normal_form").agg(
        F.count("*").alias("_n"), F.array_sort(F.collect_list("name")).alias("spellings"),
        F.sum("_lines").alias("lines"))
    return g.where(F.col("_n") >= 2).select("normal_form", "spellings", "lines")


def late_lines(lines: DataFrame) -> DataFrame:
    """Lines for a ceremony older than the newest one already seen in files received earlier.

    The newest year seen before each arrival time is a running maximum over
    the distinct arrival times, computed by
    :func:`~starlens.operators.sequence.exclusive_running_max` without
    gathering the times in one task; lines then join it on their arrival time.
    """
    clean = clean_award_lines(read_award_lines_with_lineage(lines)).where(F.col("year_edition").isNotNull()) \
        .select("src_row", "received_at", "year_edition")
    seen = exclusive_running_max(clean, "received_at", "year_edition", "newest_seen")
    joined = clean.join(seen, "received_at")
    return joined.where(F.col("year_edition") < F.col("newest_seen")).select(
        "src_row", "year_edition", F.col("newest_seen").cast("int").alias("newest_seen"),
        (F.col("newest_seen") - F.col("year_edition")).cast("int").alias("lag_years"))


LATE_LINES_SQL = f"""
WITH c AS (SELECT c.src_row, l.received_at, c.year_edition
           FROM ({CLEAN_AWARD_ROWS_SQL}) c JOIN award_rows l ON l.src_row = c.src_row
           WHERE c.year_edition IS NOT NULL),
     per AS (SELECT received_at, max(year_edition) AS y FROM c GROUP BY received_at),
     ns AS (SELECT received_at,
                   max(y) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   AS newest_seen FROM per)
SELECT c.src_row, c.year_edition, ns.newest_seen, ns.newest_seen - c.year_edition AS lag_years
FROM c JOIN ns ON ns.received_at = c.received_at
WHERE c.year_edition < ns.newest_seen
"""


def approx_top_titles(lines: DataFrame, k: int = 20, max_items_tracked: int = 16384) -> DataFrame:
    """The ``k`` titles with most lines, estimated by a mergeable frequent-items sketch.

    Each partition keeps a sketch of at most ``max_items_tracked`` counters and
    sketches merge in the aggregation, so the memory does not grow with the
    number of titles. The count error is at most about ``3.5 / max_items_tracked``
    of the lines: 0.02% for the default.
    """
    movies = read_award_lines(lines).where(F.col("movie").isNotNull()).select("movie")
    top = movies.agg(F.expr(f"approx_top_k(movie, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("title"), F.col("t.count").cast("long").alias("lines"))


# --------------------------------------------------------------------------- whole profiling run

def profile_award_file(lines: DataFrame) -> DataFrame:
    """Every profile of a delivered file in one long table: (section, column_name, item, value).

    Sections: shape, schema, nulls_raw, nulls_clean, orientation_first_seen,
    placeholder, frequencies, year_frequencies, year_range, cardinalities,
    repeated_names, birth_year_summary, lines_per_decade. Values are text so
    that the sections share one schema.
    """
    def long(df: DataFrame, section: str, column, item, value) -> DataFrame:
        return df.select(F.lit(section).alias("section"), F.col(column).cast("string").alias("column_name")
                         if column else F.lit(None).cast("string").alias("column_name"),
                         item.cast("string").alias("item"), value.cast("string").alias("value"))

    def by_stat(df: DataFrame, cols) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in cols])).alias("e"))

    shape = table_shape(lines)
    parts = [
        long(by_stat(shape, ["rows", "columns"]), "shape", None, F.col("e.k"), F.col("e.v")),
        long(schema_profile(lines), "schema", "column_name", F.col("data_type"), F.col("non_null")),
        long(null_profile_raw(lines), "nulls_raw", "column_name", F.col("nulls"), F.col("pct")),
        long(null_profile_clean(lines), "nulls_clean", "column_name", F.col("nulls"), F.col("pct")),
        long(orientation_values_first_seen(lines), "orientation_first_seen", None, F.col("value"),
             F.col("rank")),
        long(placeholder_count(lines), "placeholder", None, F.lit("Na"), F.col("na_rows")),
        long(value_frequencies(lines), "frequencies", "column_name", F.col("value"), F.col("lines")),
        long(edition_year_frequencies(lines), "year_frequencies", None, F.col("year_edition"), F.col("lines")),
        long(by_stat(edition_year_range(lines), ["min_year", "max_year"]), "year_range", None,
             F.col("e.k"), F.col("e.v")),
        long(column_cardinalities(lines), "cardinalities", "column_name", F.lit("distinct"),
             F.col("distinct_values")),
        long(repeated_names(lines), "repeated_names", None, F.col("name"), F.col("lines")),
        long(by_stat(birth_year_summary(lines), ["n", "mean", "stddev", "min", "q1", "median", "q3", "max"]),
             "birth_year_summary", None, F.col("e.k"), F.col("e.v")),
        long(lines_per_decade(lines), "lines_per_decade", None, F.col("decade"), F.col("lines")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_profile(lines: DataFrame, directory: str) -> None:
    """Write each profile of a delivered file as its own Parquet table under ``directory``."""
    profiles = {
        "table_shape": table_shape, "schema_profile": schema_profile,
        "null_profile_raw": null_profile_raw, "null_profile_clean": null_profile_clean,
        "orientation_values_first_seen": orientation_values_first_seen,
        "placeholder_count": placeholder_count, "value_frequencies": value_frequencies,
        "edition_year_frequencies": edition_year_frequencies, "edition_year_range": edition_year_range,
        "column_cardinalities": column_cardinalities, "repeated_names": repeated_names,
        "birth_year_summary": birth_year_summary, "lines_per_decade": lines_per_decade,
    }
    for name, fn in profiles.items():
        fn(lines).write.mode("overwrite").parquet(f"{directory.rstrip('/')}/{name}")

