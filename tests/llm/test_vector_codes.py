"""Vector codes against the same steps in plain Python integers."""

import hashlib
import math
from collections import defaultdict

import numpy as np

from sentiscope.llm.vector_codes import compress_vectors


def _plain_codes(rows, parts, entries, rounds=2):
    kept = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def closest(p, part):
        return min((sum((x - y) ** 2 for x, y in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            own = defaultdict(list)
            for v in cut.values():
                own[closest(p, v[p])[1]].append(v[p])
            for k, members in own.items():
                books[p][k] = [sum(c) // len(members) for c in zip(*members)]
    found = {i: [closest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    sums = defaultdict(int)
    for i, _, label in rows:
        sums[label] += sum(e for e, _ in found[i])
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {(i, "".join(f"{k:02x}" for _, k in found[i]), sum(e for e, _ in found[i]), sums[label], digest) for i, _, label in rows}


def test_codes_equal_plain_arithmetic(spark):
    random = np.random.default_rng(0)
    points = random.normal(size=(400, 8)).round(2)
    points[50:90] = points[50]
    rows = [(k * 3 - 40, p.tolist(), [None, 1, 1, 7][k % 4]) for k, p in enumerate(points)]
    bad = [(-100, None, 1), (-99, [float("nan")] * 8, 1), (-98, [None] * 8, 1), (-97, [float("inf")] * 8, None), (5000, [1.0], 1)]
    schema = "vec_id long, embedding array<double>, label int, code string"
    vectors = spark.createDataFrame([(*r, "x") for r in rows + bad], schema).repartition(5)
    found = compress_vectors(vectors, parts=4, entries=16)
    assert {tuple(r) for r in found.collect()} == _plain_codes(rows, 4, 16)
    assert found.count() == len(rows)


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert compress_vectors(spark.createDataFrame([], schema)).count() == 0
    few = spark.createDataFrame([(1, [0.5] * 32, None), (1, [0.5] * 32, None), (None, [1e30] * 32, 2)], schema)
    found = sorted(compress_vectors(few).collect(), key=lambda r: r.code)
    assert [(r.vec_id, r.error) for r in found] == [(1, 0), (1, 0), (None, 0)]
