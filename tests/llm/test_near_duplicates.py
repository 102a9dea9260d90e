"""Near duplicates among rows that share an id, and in buckets that are compared in several tiles."""

import random

from starlens.llm import near_duplicates
from tests.llm.test_document_operators import brute_force_classes, sentence


def test_all_texts_of_an_id_are_compared(spark):
    rng = random.Random(21)
    one, two = sentence(rng, 100), sentence(rng, 100)
    rows = [(5, one), (5, two), (8, one + " end"), (3, two + " end"), (9, sentence(rng, 100))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {5: 3, 8: 5, 3: 3, 9: 9}


def test_links_do_not_depend_on_the_size_of_tiles(spark, monkeypatch):
    rng = random.Random(22)
    passage, rows = sentence(rng, 70), {}
    for i in range(0, 60, 2):
        rows[i] = f"{passage} {sentence(rng, 40)}"
        rows[i + 1] = f"{rows[i]} {sentence(rng, rng.randint(1, 40))}"
    texts = spark.createDataFrame(list(rows.items()), "key long, text string")
    ids = near_duplicates.sketch_documents(texts.withColumnRenamed("key", "doc_id")).selectExpr("doc_id", "same", "doc_id AS key")
    sets = near_duplicates.shingle_sets(texts.withColumnRenamed("key", "doc_id"), ids)
    held = sets.selectExpr("7L AS bucket", "key", "n", "key AS class", "0L AS main")
    expected = brute_force_classes(rows)
    for shingles in (1 << 19, 900):
        monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", shingles)
        links = near_duplicates._links_in_tiles(held, sets, near_duplicates.SIMILARITY).collect()
        assert {frozenset(link) for link in links} == {frozenset((k, c)) for k, c in expected.items() if k != c}
