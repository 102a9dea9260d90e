"""The comparison of sources against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from starlens.llm.source_audit import TOP, audit_sources, shares

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        across = {s: c for (other, s), c in counts.items() if other == lang}

        def share(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        mine, usual = share(own), share(sum(across.values(), Counter()))
        pairs = [(s, sum((mine[t] - q) ** 2 // q for t, q in share(c).items())) for s, c in across.items() if s != source]
        excess = [(t, (mine[t] - usual[t]) ** 2 // usual[t]) for t in kept if own[t] and mine[t] > usual[t]]
        for part, items, most in (("pair", pairs, None), ("term", excess, TOP)):
            items.sort(key=lambda item: (-item[1], item[0].encode()))
            out += [(lang, source, part, *item, k + 1) for k, item in enumerate(items[:most])]
    return sorted(out)


def made_up_rows():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdéÜ中", k=rng.randint(1, 4))) for _ in range(900)]
    rows = [(rng.choice(["xx", "yy", None]), rng.choice(["one", "two", "three", None]),
             "-".join(w.upper() if rng.random() < 0.2 else w for w in rng.choices(words, k=rng.randint(1, 120)))) for _ in range(300)]
    return rows + [("xx", "empty", None), ("xx", "digits", "123 &&"), ("rare", "one", "few few"), ("rare", "two", ""), rows[0]]


def test_audit_matches_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "v") for r in rows], "lang string, source string, text string, n int, value string")
    assert sorted(map(tuple, audit_sources(docs).collect())) == expected(rows)
    # so few digests that most terms share theirs with others
    assert sorted(map(tuple, audit_sources(docs, F.xxhash64("term") % 90).collect())) == expected(rows)
    assert audit_sources(docs.limit(0)).count() == 0


def test_shares_are_exact():
    counts, totals = np.array([1, 7, 8_999_999_999_999_999]), np.array([3, 9_000_000_000_000_000, 9_000_000_000_000_000])
    assert shares(counts, totals).tolist() == [1 + 10**9 * int(a) // int(b) for a, b in zip(counts, totals)]
