"""Near-duplicate documents: ProbMinHash sketches, banding, exact verification, classes.

1. Each text becomes a set of runs of five words. Texts with equal sets form one group, of which one
   document goes on, so thousands of exact copies cost as much as one text.
2. Sketches are cut into bands. Documents that agree in a band share a bucket and are candidates.
3. In each bucket one central document, the head, is compared with those of other classes, by the Jaccard
   similarity of their whole sets. Links join classes, and the head leaves the bucket. That takes at most as
   many comparisons as there are entries, and settles most buckets of true copies.
4. Rounds of heads go on while each at least halves the pairs that are still open. What stays open then are
   mostly texts that share a passage but are not alike. In each bucket, those outside its largest class are
   compared with all others of about their length, in tiles of bounded size. Only links leave a tile.

So each pair of candidates ends in one class or has been found unlike, and no bucket has a cap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.hashing import in_parts, mix, word_hashes, word_runs
from starlens.llm.prob_minhash import band_keys, sketch_sets
from starlens.llm.tables import stored
from starlens.operators.graph import connected_components
from starlens.session import pin

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With 26 bands of 5 registers, a pair at similarity 0.8 shares no band once in 30,000 times.
BANDS, ROWS = 26, 5
#: Shingles of either side of a tile: some MB in a worker, however many documents share a bucket.
TILE_SHINGLES = 1 << 19
#: Places in the filter that finds candidates while texts are read: 16 MB, whatever the number of documents.
FILTER_PLACES = 1 << 27


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of SHINGLE_WORDS words, in lower case: their text, 48-bit hash and count."""
    hashes, owner = word_runs(*word_hashes([(t or "").lower().encode() for t in texts]), SHINGLE_WORDS)
    keys, counts = np.unique((owner.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)), return_counts=True)
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts


def _each_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in in_parts([(t or "").encode() for t in batch["text"]]):
            yield batch.iloc[part]


def _same(owner: np.ndarray, sets: np.ndarray, size: int) -> list[bytes]:
    """Per text, 16 bytes that are equal for equal sets."""
    same = np.zeros((size, 2), np.uint64)
    for k in range(2):
        np.add.at(same[:, k], owner, mix(sets * np.uint64(2) + np.uint64(k)))
    return [row.tobytes() for row in same]


def sketch_documents(docs: DataFrame, by_count: bool = False) -> DataFrame:
    """Per document: ``same``, equal for equal shingle sets; their number ``n``; and its ``bands``.

    ``by_count`` weighs a shingle by its occurrences; else all weigh the same, and sketches estimate
    the plain Jaccard similarity.
    """
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _each_part(batches):
            owner, sets, counts = shingles(list(part["text"]))
            weights = counts.astype(float) if by_count else np.ones(len(sets))
            bands = band_keys(sketch_sets(owner, sets, weights, len(part), BANDS * ROWS), BANDS)
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "same": _same(owner, sets, len(part)),
                                "n": np.bincount(owner, minlength=len(part)), "bands": list(bands)})

    return (docs.where("doc_id IS NOT NULL").select("doc_id", "text")
            .mapInPandas(sketch, "doc_id long, same binary, n long, bands array<long>"))


def _filter_places() -> list[Column]:
    return [F.pmod(F.xxhash64("doc_id", F.lit(k)), F.lit(FILTER_PLACES)) for k in range(2)]


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A Bloom filter of ``doc_id`` as FILTER_PLACES bits; Spark sets them, in words of 32."""
    words = (ids.select(F.explode(F.array(*_filter_places())).alias("place"))
             .groupBy(F.expr("place div 32").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place % 32 AS int)))").alias("bits")).toPandas())
    found = np.zeros(FILTER_PLACES // 32, np.uint32)
    found[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return found


def shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Per ``key`` of ``ids`` (doc_id, same, key), the shingles as an array of 32-bit hashes, and their number ``n``.

    Few documents are candidates, so a filter of fixed size picks them as texts are read and only their sets
    are shuffled. What it lets through by chance goes in the join; as it fills up, more does.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(_id_filter(ids))

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def candidates() -> Iterator[pd.DataFrame]:
            for batch in batches:
                bits = [wanted.value[batch[k] // 32] >> (batch[k] % 32).to_numpy(np.uint32) for k in ("one", "two")]
                yield batch[(bits[0] & bits[1] & 1).astype(bool)]

        for part in _each_part(candidates()):
            owner, sets, _ = shingles(list(part["text"]))
            ends = np.searchsorted(owner, np.arange(len(part) + 1))
            values = (sets >> np.uint64(16)).astype(np.uint32).view(np.int32)
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "same": _same(owner, sets, len(part)), "n": np.diff(ends),
                                "shingles": [values[a:b] for a, b in zip(ends, ends[1:])]})

    one, two = _filter_places()
    found = (docs.where("doc_id IS NOT NULL").select("doc_id", "text", one.alias("one"), two.alias("two"))
             .mapInPandas(collect, "doc_id long, same binary, n long, shingles array<int>"))
    return found.join(ids, ["doc_id", "same"]).select("key", "n", "shingles").dropDuplicates(["key"])


def _open_buckets(held: DataFrame, classes: DataFrame) -> tuple[DataFrame, int]:
    """The entries of buckets that hold several classes, with the largest class ``main``; and the pairs between classes."""
    held = pin(held.join(classes, "key"))
    sizes = held.groupBy("bucket", "class").agg(F.count("*").alias("k")).groupBy("bucket").agg(
        F.sum("k").alias("size"), F.sum(F.col("k") * F.col("k")).alias("within"), F.max_by("class", "k").alias("main"))
    sizes = pin(sizes.where("size * size > within"))
    pairs = sizes.agg(F.sum((F.col("size") * F.col("size") - F.col("within")) / 2)).first()[0]
    return held.join(sizes.select("bucket", "main"), "bucket"), int(pairs or 0)


def _links_of_heads(met: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Classes (one, two) that are linked by a head and a document it has met."""
    pairs = met.where((F.col("class") != F.col("hub_class")) & (F.least("n", "hub_n") >= similarity * F.greatest("n", "hub_n")))
    pairs = stored(pairs.select("hub", "hub_class", "key", "class").distinct(), "candidates")
    hubs = sets.select(F.col("key").alias("hub"), F.col("n").alias("hub_n"), F.col("shingles").alias("hub_shingles"))
    both = pairs.join(sets, "key").join(hubs, "hub").withColumn("common", F.size(F.array_intersect("hub_shingles", "shingles")))
    return (both.where(F.col("common") >= similarity * (F.col("n") + F.col("hub_n") - F.col("common")))
            .select(F.col("hub_class").alias("one"), F.col("class").alias("two")).distinct())


def _links_in_tiles(held: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Classes (one, two) that are linked by any two documents of a bucket.

    Documents outside the largest class of their bucket ask, all are asked. Either side is dealt into parts of
    about TILE_SHINGLES, and every two parts meet in a tile.
    """
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("n")
        n, classes = tile["n"].to_numpy(), tile["class"].to_numpy()
        shingle = np.unique(np.concatenate(list(tile["shingles"])), return_inverse=True)[1]
        ends, mine = np.concatenate([[0], np.cumsum(n)]), np.zeros(len(shingle), bool)
        links = {}
        for i in np.flatnonzero(tile["asks"]):
            own = shingle[ends[i]:ends[i + 1]]
            low, high = np.searchsorted(n, similarity * n[i] - 1e-6), np.searchsorted(n, n[i] / similarity + 1e-6)
            mine[own] = True
            common = np.add.reduceat(mine[shingle[ends[low]:ends[high]]], ends[low:high] - ends[low], dtype=np.int64)
            mine[own] = False
            alike = (common >= similarity * (n[low:high] + n[i] - common)) & (classes[low:high] != classes[i])
            links.update(dict.fromkeys((classes[i], other) for other in classes[low:high][alike]))
        return pd.DataFrame(list(links), columns=["one", "two"], dtype=np.int64)

    asks = F.col("class") != F.col("main")
    parts = held.groupBy("bucket").agg(*[F.ceil(F.sum(n) / TILE_SHINGLES).cast("int").alias(side) for side, n in
                                         (("asking", F.when(asks, F.col("n"))), ("asked", F.col("n")))])
    part = F.xxhash64("key")
    dealt = held.join(parts, "bucket").select(
        "bucket", "key", "class", asks.alias("asks"), F.pmod(part, "asking").alias("row"), F.pmod(part, "asked").alias("column"),
        "asking", "asked")
    rows = dealt.where("asks").select("bucket", "key", "class", "asks", "row", F.expr("explode(sequence(0L, asked - 1L))").alias("column"))
    columns = dealt.select("bucket", "key", "class", F.lit(False).alias("asks"),
                           F.expr("explode(sequence(0L, asking - 1L))").alias("row"), "column")
    tiles = stored(rows.unionByName(columns).groupBy("bucket", "row", "column", "key", "class").agg(F.max("asks").alias("asks")), "tiles")
    return (tiles.join(sets, "key").groupBy("bucket", "row", "column")
            .applyInPandas(compare, "one long, two long").distinct())


def _joined(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (key, class) after joining those that are linked; only links between classes are followed."""
    links = pin(links)
    if links.isEmpty():
        return classes
    members = links.select("one", F.col("two").alias("class")).unionByName(links.select("one", F.col("one").alias("class")))
    into = connected_components(members, "class", ["one"], component="into", size=None)
    return pin(classes.join(into, "class", "left").select("key", F.coalesce("into", "class").alias("class")))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document id: ``doc_id``, its ``class_id`` (the smallest id in its class).

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``similarity``; classes are the connected parts. Words are compared in lower case. Texts of under
    five words are one shingle; null, empty and blank texts have none and equal each other. Rows
    without an id have no class and are left out. All texts of an id on several rows are compared, and the id
    gets the smallest of their classes. Other columns are ignored.
    """
    sketches = pin(sketch_documents(docs))
    groups = pin(sketches.groupBy("same").agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands"),
                                              F.min("n").alias("n")).withColumn("key", F.monotonically_increasing_id()))
    entries = groups.where("n > 0").select("key", "n", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    entries = pin(entries.join(shared, "bucket"))
    central = pin(entries.groupBy("key").agg(F.sum("size").alias("central")))
    sets = pin(shingle_sets(docs, groups.join(central, "key").select(F.col("first_id").alias("doc_id"), "same", "key")))
    held = entries.drop("size").join(central, "key")
    classes, before = central.select("key", F.col("key").alias("class")), None
    while True:
        held, pairs = _open_buckets(held, classes)
        if not pairs:
            break
        if before and pairs > before / 2:
            classes = _joined(classes, _links_in_tiles(held, sets, similarity))
            break
        heads = held.groupBy("bucket").agg(F.max_by(F.struct("key", "class", "n"), F.struct("central", "key")).alias("h"))
        heads = pin(heads.select("bucket", F.col("h.key").alias("hub"), F.col("h.class").alias("hub_class"), F.col("h.n").alias("hub_n")))
        met = held.join(heads, "bucket").where("key <> hub")
        classes = _joined(classes, _links_of_heads(met, sets, similarity))
        held, before = met.select("bucket", "key", "n", "central"), pairs
    found = groups.select("same", "first_id", "key").join(classes, "key", "left").withColumn("class", F.coalesce("class", "key"))
    found = pin(found)
    smallest = pin(found.groupBy("class").agg(F.min("first_id").alias("class_id")))
    return (sketches.select("doc_id", "same").join(pin(found.join(smallest, "class").select("same", "class_id")), "same")
            .groupBy("doc_id").agg(F.min("class_id").alias("class_id")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document of the folder."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
