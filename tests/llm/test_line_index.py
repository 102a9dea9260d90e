"""Line deduplication against brute force, before and after deletions. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from starlens.llm.cuckoo import CuckooFilter
from starlens.llm.line_index import LineIndex, drop_repeated_lines

WHITE_SPACE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts():
    rng = random.Random(3)
    common = [" ".join(rng.choices(["alpha", "beta", "gamma", "Delta", "été"], k=3)) for _ in range(12)]
    odd = [None, "", "\n\n", "short\nshort", "ÉÉÉÉÉÉÉÉÉÉ\n  one shared Line \t", "éééééééééé\nONE SHARED LINE\r\nother", "a\x00b" * 9]
    return odd + ["\n".join(rng.choices(common, k=rng.randint(1, 9)) + [f"only here {i}"]) for i in range(40)]


def expected(rows):
    def key(line):
        return line.strip(WHITE_SPACE).translate(LOWER)

    first = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            place = 2**63 - 1 if doc_id is None else doc_id
            first[key(line)] = min(place, first.get(key(line), place))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == (2**63 - 1 if doc_id is None else doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def result(docs, index):
    rows = drop_repeated_lines(docs, index).select("document.doc_id", "n_lines", "n_dropped", "kept_text").collect()
    return sorted(map(tuple, rows), key=str)


@pytest.fixture(scope="module")
def rows():
    found = list(enumerate(texts()))
    return [*found, found[9], (None, found[8][1]), (None, "held by rows without id\n" * 2), (None, "held by rows without id")]


def frame(spark, rows):
    # other columns have names that the operator uses inside
    return spark.createDataFrame([(i, t, "k", 1, "p") for i, t in rows], "doc_id long, text string, keys string, n_dropped int, place string")


def test_lines_stay_in_the_first_document_that_holds_them(spark, rows):
    docs = frame(spark, rows)
    assert result(docs, LineIndex.empty(spark).insert(docs)) == expected(rows)
    none = frame(spark, [])
    assert result(none, LineIndex.empty(spark).insert(none)) == []


def test_documents_come_and_go(spark, rows):
    rows = [r for r in rows if r[0] is not None]
    early, late = ([r for r in rows if (r[0] % 3 == 0) == part] for part in (True, False))
    index = LineIndex.empty(spark).insert(frame(spark, early)).insert(frame(spark, late)).insert(frame(spark, late[:5]))
    assert result(frame(spark, rows), index) == expected(rows)
    left = index.delete(frame(spark, early))
    assert result(frame(spark, late), left) == expected(late)
    assert left.references.count() == LineIndex.empty(spark).insert(frame(spark, late)).references.count()


def test_filter_holds_what_was_added_and_forgets_what_was_removed():
    hashes = np.random.default_rng(4).integers(0, 2**63, 30_000, np.uint64)
    one = CuckooFilter()
    for part in np.split(hashes, 30):
        one.add(part)
    one = CuckooFilter(one.to_bytes())
    assert one.holds(hashes).all()
    one.remove(hashes[:20_000])
    assert one.holds(hashes[20_000:]).all() and one.holds(hashes[:20_000]).mean() < 0.01
    assert sum(np.count_nonzero(t) for t in one.tables) == 10_000
    assert not CuckooFilter().holds(hashes).any()
