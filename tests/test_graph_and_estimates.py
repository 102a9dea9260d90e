"""Connected components against union-find; estimates within their stated error."""

import random

from pyspark.sql import functions as F

from starlens.operators import graph
from starlens.operators.graph import connected_components
from starlens.plans import awards, lines
from starlens.jobs import award_lines, stored_star


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for node, group in pairs:
        find(node)
        if group in groups:
            a, b = find(node), find(groups[group])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            groups[group] = node
    return {n: find(n) for n in parent}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    pairs = [(rng.randrange(0, 300), rng.randrange(0, 200)) for _ in range(400)]
    pairs += [(1000 + i, 5000 + i) for i in range(50)]  # a long chain through shared groups
    pairs += [(1000 + i + 1, 5000 + i) for i in range(50)]
    df = spark.createDataFrame(pairs, "node long, grp long")
    got = {r.node: (r.component, r.size) for r in connected_components(df, "node", ["grp"]).collect()}
    expected = union_find(pairs)
    sizes = {}
    for root in expected.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {n: (root, sizes[root]) for n, root in expected.items()}


def test_rows_of_a_hot_component_are_split(spark):
    """With 90% of the nodes in one component, the join back to the nodes is split over tasks."""
    pairs = [(i, i // 3 if i < 18000 else i) for i in range(20000)] + [(3 * g, 50000) for g in range(6000)]
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        found = connected_components(spark.createDataFrame(pairs, "node long, grp long"), "node", ["grp"])
        assert max(r["size"] for r in found.collect()) == 18000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_distinct_winner_estimate(spark, small_dir):
    star = stored_star(spark, small_dir)
    est = {r.decade: r.distinct_winners for r in awards.approx_distinct_winners_by_decade(star).collect()}
    exact = star["award"].join(star["edition"], "edition_id") \
        .groupBy((F.col("year") - F.pmod("year", F.lit(10))).alias("decade")) \
        .agg(F.count_distinct("winner_id").alias("n")).collect()
    for r in exact:
        if r.n < 100:
            assert est[r.decade] == r.n
        else:
            assert abs(est[r.decade] - r.n) <= 0.05 * r.n


def test_age_quantiles_are_observed_ages_near_target_rank(spark, small_dir):
    star = stored_star(spark, small_dir)
    got = awards.approx_age_quantiles_by_category(star).collect()
    ages = awards._ages(star, {"category": ["category"]}).groupBy("category") \
        .agg(F.sort_array(F.collect_list("age")).alias("a")).collect()
    by_cat = {r.category: r.a for r in ages}
    for r in got:
        a = by_cat[r.category]
        assert r.n == len(a)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, v in enumerate(a) if v == q]
            assert ranks, (r.category, q)
            slack = max(1.0, 0.01 * len(a))
            assert min(abs(k - p * len(a)) for k in ranks) <= slack


def test_top_titles_within_error(spark, small_dir):
    df = award_lines(spark, small_dir)
    got = {r.title: r.lines for r in lines.approx_top_titles(df, k=20).collect()}
    movies = lines.read_award_file(df).where(F.col("movie").isNotNull())
    n = movies.count()
    exact = {r.movie: r.c for r in movies.groupBy("movie").agg(F.count("*").alias("c")).collect()}
    assert len(got) <= 20
    for t, c in got.items():
        assert abs(c - exact[t]) <= 0.001 * n
    kth = sorted(exact.values(), reverse=True)[19]
    for t, c in exact.items():
        if c > kth + 0.002 * n:
            assert t in got


def test_spelling_variants_brute_force(spark):
    import unicodedata
    # made-up names: case, spacing and compatibility variants of the same person
    names = ["Ana Lima", "ana lima", "Ana  Lima", "Bo", "Ｂｏ", "Cy", "Cy", None]
    df = spark.createDataFrame([(i + 1, "f", None, n) for i, n in enumerate(names)],
                               "src_row long, src_file string, received_at timestamp_ntz, name string")
    for c in ["birth_year", "birth_date", "birthplace", "race_ethnicity", "religion", "sexual_orientation",
              "year_edition", "category", "movie"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = {r.normal_form: (list(r.spellings), r.lines) for r in lines.name_spelling_variants(df).collect()}

    def nf(s):
        return " ".join(unicodedata.normalize("NFKC", s).casefold().split())

    groups = {}
    for n in names:
        if n is not None:
            groups.setdefault(nf(n), []).append(n)
    expected = {k: (sorted(set(v)), len(v)) for k, v in groups.items() if len(set(v)) >= 2}
    assert got == expected


def test_joined_groups_leave_the_search(spark, monkeypatch):
    """Ten nodes in one group are joined at once, so that only the far pair is left for later rounds."""
    left, pin = [], graph.pin

    def counted(df):
        held = pin(df)
        if "_low" in held.columns:
            left.append(held.count())
        return held

    monkeypatch.setattr(graph, "pin", counted)
    pairs = [(i, 0) for i in range(10)] + [(5, 1), (20, 1), (20, 2), (15, 2)]
    found = graph.connected_components(spark.createDataFrame(pairs, "node long, grp long"), "node", ["grp"])
    assert {r.node: (r.component, r.size) for r in found.collect()} == {n: (0, 12) for n in [*range(10), 15, 20]}
    assert left[0] == 14 and left[-1] == 0 and all(n <= 4 for n in left[1:])
