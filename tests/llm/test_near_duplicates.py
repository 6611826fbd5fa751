"""Near-duplicate groups against a comparison of all pairs."""

import random

from sentiscope.llm.near_duplicates import components, near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def _expected(rows, size, percent):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()

    sets = {i: shingles(t) for i, t, _ in rows if i is not None}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


def test_groups_equal_all_pairs(spark):
    random.seed(3)
    words = [f"w{k}" for k in range(500)]
    rows = [(0, None, "x"), (1, "", "x"), (2, " \t\n", None), (3, "one two", "x"), (4, "One  TWO", "x"), (5, "two one", "x")]
    for group in range(12):
        base = random.choices(words, k=80)
        for _ in range(12):  # made-up copies with up to four changed words, and exact ones
            copy = list(base)
            for _ in range(random.randint(0, 4)):
                copy[random.randrange(80)] = random.choice(words)
            rows.append((len(rows), " ".join(copy), None))
    rows.append((len(rows), "many " * 30_000, None))
    random.shuffle(rows)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), 4, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _expected(rows, 4, 80)


def test_repeated_and_missing_ids_and_no_rows(spark):
    rows = [(None, "a b c d e f", None), (7, "a b c d e f", None), (7, "a b c d e f", None)]
    found = sorted(near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in found] == [(7, 7, True), (7, 7, True), (None, None, True)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(100, 160)], "a long, b long")
    assert {r.component for r in components(links).collect()} == {100}
