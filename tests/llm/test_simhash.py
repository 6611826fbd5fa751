"""SimHash groups against a comparison of all pairs."""

import re

import numpy as np
import pytest
import xxhash

from sentiscope.llm import simhash


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    shingles = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _plain_groups(marks, distance=4):
    """Smallest index that each index reaches over pairs of values close to each other."""
    marks = np.array(marks, np.uint64)
    group = np.arange(len(marks))
    near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= distance
    while True:
        lower = np.where(near, group[None, :], len(marks)).min(1)
        if (lower == group).all():
            return group.tolist()
        group = lower


def test_groups_equal_a_comparison_of_all_pairs(spark):
    random = np.random.default_rng(1)
    words = [f"w{k}" for k in range(400)]
    texts = []
    for _ in range(12):
        base = random.choice(words, 300).tolist()
        for k in range(12):
            own = list(base)
            for at in random.integers(0, 300, k // 2):
                own[at] = str(random.choice(words))
            texts.append("  ".join(own))
    texts += ["", None, " \n", "one", "ONE", "two words", texts[0].upper(), "É a\u00a0b c", "long text " * 80_000]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    found = sorted(simhash.simhash_groups(docs, size=4).collect())
    marks = [_plain_fingerprint(t) for t in texts[:-1]]
    assert [int(r.fingerprint, 16) for r in found[:-1]] == marks
    groups = _plain_groups([int(r.fingerprint, 16) for r in found])
    assert 12 < len(set(groups)) < len(texts) - 20
    assert [r.component_id for r in found] == groups


@pytest.mark.parametrize("crowded", [3, simhash.CROWDED])
def test_crowded_keys_lose_no_link(spark, crowded):
    random = np.random.default_rng(2)
    marks = np.zeros(300, np.uint64)
    for k in range(300):
        for bit in random.choice(64, random.integers(0, 9), replace=False):
            marks[k] ^= np.uint64(1 << int(bit))
    marks = np.unique(marks)
    rows = spark.createDataFrame([(int(m),) for m in marks.view(np.int64)], "fingerprint long")
    links = simhash.linked_fingerprints(rows, crowded=crowded).collect()
    place = {int(m): k for k, m in enumerate(marks.view(np.int64))}
    group = list(range(len(marks)))
    for _ in marks:
        for a, b in links:
            group[place[a]] = group[place[b]] = min(group[place[a]], group[place[b]])
    assert group == _plain_groups(marks)


def test_masks_meet_for_every_difference():
    random = np.random.default_rng(3)
    for rows in (10, 10**6, 10**10):
        masks = simhash.block_masks(4, rows)
        for _ in range(300):
            flips = sum(1 << int(bit) for bit in random.choice(64, 4, replace=False))
            assert any(flips & mask == 0 for mask in masks)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (None, "else")], "doc_id long, text string")
    assert simhash.simhash_groups(docs.limit(0)).count() == 0
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.simhash_groups(docs).collect()) == [(0, 0), (0, 3), (3, 3)]
