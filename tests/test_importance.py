"""Page importance against an exact solution."""

import numpy as np

from sentiscope.operators.importance import link_importance


def _exact(n, links, damping=0.85):
    step = np.zeros((n, n))
    for a, b in links:
        step[b, a] = 1
    out = step.sum(0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - damping * step, np.full(n, (1 - damping) / n))


def test_within_one_percent_of_the_exact_solution(spark):
    random = np.random.default_rng(0)
    links = {(int(a), int(b)) for a, b in zip(random.integers(0, 60, 200), random.integers(0, 60, 200) ** 2 // 60)}
    links |= {(k, k + 1) for k in range(60, 99)} | {(99, 99), (5, 60)}  # a long chain that ends in a link to itself
    pages = spark.createDataFrame([(str(k),) for k in range(102)], "url string")
    found = link_importance(pages, spark.createDataFrame([(str(a), str(b)) for a, b in links], "src string, dst string"))
    values = {int(r.url): r.importance for r in found.collect()}
    exact = _exact(102, links)
    assert all(abs(values[k] - exact[k]) < 0.01 * exact[k] for k in range(102)) and len(values) == 102
    assert abs(sum(values.values()) - 1) < 1e-9
    assert link_importance(pages.limit(0), spark.createDataFrame([], "src string, dst string")).count() == 0
