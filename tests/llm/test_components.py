import random

from patrolstream.llm.components import connected_components


def brute(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_matches_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    links += [(i, i + 1) for i in range(1000, 1040)] + [(2000, 2000 + i) for i in range(200)] + [(7, 7)]
    want = {n: r for n, r in brute(links).items() if n != r}
    out = connected_components(spark.createDataFrame(links + links[:30] + [(None, 5)], "a long, b long")).collect()
    assert len(out) == len(want)
    assert {r.node: r.root for r in out} == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
