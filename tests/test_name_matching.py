"""Misspelt names, against a comparison of every new name with every stored one."""

import datetime
import random
import unicodedata

from starlens import jobs
from starlens.plans import lines, matching


def form(text):
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def expected(valid, winners, most):
    stored, counts = {w.name for w in winners}, {}
    for r in valid:
        if r.name not in stored and r.birth_date:
            counts[r.name, r.birth_date] = counts.get((r.name, r.birth_date), 0) + 1
    found = [(name, w.winner_id, w.name, edits(form(name), form(w.name)), n)
             for (name, date), n in counts.items() for w in winners if w.birth_date == date]
    return sorted(f for f in found if f[3] <= most)


def test_delivered_names(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        valid = lines.valid_award_rows(jobs.award_lines(spark, folder)).collect()
        want = expected(valid, jobs.stored_star(spark, folder)["winner"].collect(), 2)
        assert sorted(map(tuple, jobs.match_new_names(spark, folder).collect())) == want


def test_every_edit_within_the_bound_is_found(spark, small_dir):
    """Names made up for the test: short ones, ones beyond the basic plane, and up to four random edits."""
    rng, day = random.Random(5), datetime.date(1950, 1, 2)
    names = ["", "a", "Bo", "Ana", "Zoë Ωm", "Li 𝒳u", "Marguerite Delacroix"] + [
        "".join(rng.choice("abc ") for _ in range(rng.randint(1, 9))) for _ in range(60)]
    winners = spark.createDataFrame([(i, n, day) for i, n in enumerate(dict.fromkeys(names))], "winner_id long, name string, birth_date date")
    changed = set()
    for name in names * 3:
        for _ in range(rng.randint(1, 4)):
            at = rng.randint(0, len(name))
            name = name[:at] + rng.choice(["", "b", "é"]) + name[at + rng.randint(0, 1):]
        changed.add(name)
    template = jobs.award_lines(spark, small_dir).limit(1).drop("src_row", "name", "birth_date", "race_ethnicity", "year_edition", "category", "movie")
    rows = spark.createDataFrame([(i, n, "1950-01-02", "Black", "1990", "Best Score", "A Film") for i, n in enumerate(sorted(changed))],
                                 "src_row long, name string, birth_date string, race_ethnicity string, year_edition string, category string, movie string")
    delivered = rows.crossJoin(template)
    valid = lines.valid_award_rows(delivered).collect()
    for most in (0, 1, 2, 3):
        got = sorted(map(tuple, matching.match_new_names(delivered, winners, most).collect()))
        assert got == expected(valid, winners.collect(), most) and (got or not most)


def test_stored_names_are_not_broadcast(spark, small_dir):
    """A stored name has several pieces, so a table that seems small enough can fill the driver's memory."""
    found = jobs.match_new_names(spark, small_dir)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [birth_date" in plan
