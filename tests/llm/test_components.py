"""Connected components against a plain union of sets."""

import random

from tillscope.llm.components import connected_components, merged_components


def by_force(links):
    part = {n: n for link in links for n in link}
    for a, b in links:
        old, new = max(part[a], part[b]), min(part[a], part[b])
        part = {n: new if p == old else p for n, p in part.items()}
    return part


def some_links():
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1_000, 1_200)]
    star = [(i, 777) for i in range(2_000, 2_300)]
    return chain + star + [(rng.randrange(400), rng.randrange(400)) for _ in range(180)]


def test_chains_stars_and_random_links(spark):
    links = some_links()
    got = connected_components(spark.createDataFrame(links + links[:50] + [(5, 5)], "a bigint, b bigint"))
    assert dict(map(tuple, got.collect())) == by_force([link for link in links if link[0] != link[1]])
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def test_later_links_join_components(spark):
    links = [link for link in some_links() if link[0] != link[1]]
    later = [(1_000, 2_005), (2_006, 777), (5_000, 5_001), (5_001, 399), (1_100, 1_050)]
    frame = lambda rows: spark.createDataFrame(rows, "a bigint, b bigint")
    first = connected_components(frame(links))
    assert dict(map(tuple, merged_components(first, frame(later)).collect())) == by_force(links + later)
    assert merged_components(first, frame(later[1:2])).count() == len(by_force(links))
