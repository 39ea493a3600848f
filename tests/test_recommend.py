"""The best unseen items against scoring everything."""

import numpy as np

from quarry.operators.recommend import recommend_unseen, top_unseen


def test_equals_scoring_all_pairs(spark):
    rng = np.random.default_rng(5)
    users, items = (rng.gamma(0.5, size=(n, 6)).astype(np.float32) for n in (40, 900))
    seen = rng.random((40, 900)) < 0.3
    seen[0], seen[1] = True, np.arange(900) >= 4
    expected = np.where(seen, -np.inf, users @ items.T)
    item, user = np.nonzero(seen.T)
    best, at = top_unseen(users, items, (user, item), 5)
    assert np.allclose(best, -np.sort(-expected, axis=1)[:, :5])
    real = np.isfinite(best)
    assert real.sum(axis=1).tolist() == [0, 4] + [5] * 38
    assert np.allclose(np.take_along_axis(expected, at, 1)[real], best[real])

    def frame(name, factors):
        return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(factors)], f"{name} int, features array<float>")

    pairs = spark.createDataFrame([(int(u), int(i)) for u, i in zip(user, item)], "user int, item int")
    got = recommend_unseen(frame("user", users), frame("item", items), pairs, 5).collect()
    assert sorted((r.user, r["rank"], r["item"]) for r in got) == [(u, r + 1, at[u, r]) for u in range(40) for r in range(5) if real[u, r]]
