from collections import defaultdict

import pytest

from quarry.operators.graph import core_numbers
from quarry.plans.messenger import messenger_cores
from tests.conftest import data_root


def peel(pairs):
    """Core numbers by taking away the node with the fewest neighbours again and again."""
    near = defaultdict(set)
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    left, core, k = {n: len(v) for n, v in near.items()}, {}, 0
    while left:
        node = min(left, key=left.get)
        k = max(k, left.pop(node))
        core[node] = k
        for other in near[node] & left.keys():
            left[other] -= 1
    return {(n, len(near[n]), core[n]) for n in near}


@pytest.mark.parametrize("pairs", [
    [], [(1, 1)], [(1, 2)], [(1, 2), (2, 1), (2, 3), (3, 1), (3, 4)], [(i, i + 1) for i in range(60)],
    [(a, b) for a in range(6) for b in range(a)] + [(0, i) for i in range(10, 60)] + [(i, i + 1) for i in range(10, 30)]])
def test_cores_equal_plain_peeling(spark, pairs):
    assert {tuple(r) for r in core_numbers(spark.createDataFrame(pairs, "a long, b long")).collect()} == peel(pairs)


def test_messenger_cores(spark):
    path = f"{data_root()}/odd"
    pairs = [tuple(r) for r in spark.read.parquet(f"{path}/messages.parquet").select("user_id", "receiver_id").dropna().collect()]
    assert {tuple(r) for r in messenger_cores(spark, path).collect()} == peel(pairs)
