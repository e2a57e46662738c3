import random

from venuekit.operators.components import connected_components


def _brute_force(pairs):
    label = {x: x for p in pairs for x in p}
    while True:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
        if not changed:
            return label


def _run(spark, pairs):
    return {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}


def test_random_graphs_long_chains_and_stars(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(170)]
    pairs += [(1000 + i, 1001 + i) for i in range(200)]
    pairs += [(2000, 2001 + i) for i in range(100)] + [(5, 5), (5, 5), (3000, 3000)]
    assert _run(spark, pairs) == _brute_force(pairs)


def test_nulls_and_no_pairs(spark):
    assert _run(spark, [(None, 1), (2, None), (7, 4)]) == {7: 4, 4: 4}
    assert _run(spark, []) == {}
