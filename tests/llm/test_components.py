from sentiloom.llm import components


def _found(df):
    return {r.node: r.component for r in df.collect()}


def test_few_links_are_followed_in_one_part_and_many_in_several(spark, monkeypatch):
    # A chain, a star and a pair, some links twice or from a node to itself.
    links = [(i, i + 1) for i in range(20)] + [(50, 50 + i) for i in range(9)] + [(71, 70), (70, 71), (3, 3)]
    expected = {**{i: 0 for i in range(21)}, **{50 + i: 50 for i in range(9)}, 70: 70, 71: 70}
    df = spark.createDataFrame(links, "a long, b long").repartition(6)
    together = components.connected_components(df)
    assert _found(together) == expected
    assert together.rdd.getNumPartitions() == 1
    monkeypatch.setattr(components, "FEW_LINKS", 5)
    spread = components.connected_components(df)
    assert _found(spread) == expected
    assert spread.rdd.getNumPartitions() > 1


def test_without_links_there_are_no_components(spark):
    assert _found(components.connected_components(spark.createDataFrame([], "a long, b long"))) == {}
