import random

from pyspark.sql import functions as F

from sentiloom.operators.ranking import global_rank, running_totals


def test_global_rank_matches_a_sort(spark):
    rng = random.Random(3)
    rows = [(f"w{i}", rng.randint(1, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "term string, n long").repartition(7)
    ranked = global_rank(df, [F.desc("n"), F.asc("term")], "r").collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r.r, r.term) for r in ranked) == [(i + 1, t) for i, (t, _) in enumerate(want)]
    top = global_rank(df, [F.desc("n"), F.asc("term")], "r", limit=10).collect()
    assert sorted(r.r for r in top) == list(range(1, 11))


def test_running_totals_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 2), round(rng.random(), 2), rng.randint(0, 3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "g int, s double, v long")
    got = running_totals(df, ["g"], "s", ["v"]).collect()
    assert len(got) == len({(g, s) for g, s, _ in rows})
    for r in got:
        assert r.v_below == sum(v for g, s, v in rows if g == r.g and s < r.s)
        assert r.v == sum(v for g, s, v in rows if g == r.g and s == r.s)
