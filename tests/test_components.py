"""Connected components of small link tables."""

from threatlens.operators.components import connected_components


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(400, 440)]
    links = spark.createDataFrame([*chain, *star, *star, (7, 7), (None, 3), (9, 8)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 400 for i in range(400, 440)}, 500: 400, 8: 8, 9: 8}
    assert connected_components(links.limit(0)).count() == 0
