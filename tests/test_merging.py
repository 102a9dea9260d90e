"""Merging spelling variants, against plain Python on the tables of the same star."""

import threading
import unicodedata
from collections import Counter, defaultdict

from starlens import jobs
from starlens.plans import merging


def form(text):
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def expected(star):
    awards = {r.award_id: r.asDict() for r in star["award"].collect()}
    texts = {}
    for table, (key, text) in (("winner", ("winner_id", "name")), ("film", ("film_id", "title")), ("category", ("category_id", "category"))):
        counts, groups = Counter(a[key] for a in awards.values()), defaultdict(list)
        rows = {r[key]: r for r in star[table].collect()}
        for i, r in rows.items():
            groups[form(r[text])].append(i)
        new = {i: min(ids) for ids in groups.values() for i in ids}
        texts[key] = {min(ids): rows[min(ids, key=lambda i: (-counts[i], i))][text] for ids in groups.values()}
        for a in awards.values():
            a[key] = new[a[key]]
        if table == "winner":
            held = Counter(rows[i].ethnicity for i in texts[key])
            usual = {e: min((o for o in held if form(o) == form(e)), key=lambda o: (-held[o], o)) for e in held}
            ethnicity = {i: usual[rows[i].ethnicity] for i in texts[key]}
    kept = {}
    for i in sorted(awards):
        a = awards[i]
        kept.setdefault((a["winner_id"], a["category_id"], a["edition_id"]), a)
    return sorted((a["award_id"], a["winner_id"], a["film_id"], a["category_id"], a["edition_id"], texts["winner_id"][a["winner_id"]],
                   ethnicity[a["winner_id"]], texts["film_id"][a["film_id"]], texts["category_id"][a["category_id"]]) for a in kept.values())


def test_variants_of_all_dimensions_are_sought_at_the_same_time(spark, small_dir, monkeypatch):
    all_seeking, seek = threading.Barrier(len(merging.MERGED_DIMENSIONS)), merging.merged_rows

    def seek_with_the_others(*args):
        all_seeking.wait(timeout=60)
        return seek(*args)

    monkeypatch.setattr(merging, "merged_rows", seek_with_the_others)
    star = jobs.stored_star(spark, small_dir)
    assert 0 < merging.plan_merge(star)["award"].count() <= star["award"].count()
