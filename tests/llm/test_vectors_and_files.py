"""Nearest neighbours against a full comparison; token files as an exact round trip."""

import os

import numpy as np
import pyarrow as pa
import pytest

from sentiscope.config import new_run_dir
from sentiscope.llm.neighbours import nearest_neighbours
from sentiscope.llm.token_coder import decode, encode
from sentiscope.llm.token_files import read_token_files, write_token_files
from sentiscope.llm.tokens import WordEncoder, read_definition


def test_neighbours_reach_the_recall_of_a_full_search(spark):
    random = np.random.default_rng(0)
    points = (random.normal(size=(30, 1, 16)) + 0.4 * random.normal(size=(30, 80, 16))).reshape(-1, 16)
    points[100:160] = points[100]  # copies, more than are asked for
    rows = [(k, p.tolist(), "x") for k, p in enumerate(points)]
    odd = [(3000, None, "x"), (3020, [0.0] * 16, "x"), (3040, [float("nan")] * 16, "x"), (3060, [None] * 16, "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    hits = 0
    for query in range(0, len(points), 20):
        scores = np.einsum("nd,d->n", points, points[query])
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(points)), -scores))[:20].tolist()
        hits += len(set(best) & set(found[query].values()))
    assert set(found) == set(range(0, len(points), 20)) and hits >= 0.9 * 20 * len(found)
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0


def _table(spark, points):
    values = pa.FixedSizeListArray.from_arrays(pa.array(points.ravel()), points.shape[1]).cast(pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"vec_id": np.arange(len(points)), "embedding": values}))


def test_recall_holds_with_several_hundred_lists(spark):
    points = np.random.default_rng(0).normal(size=(120_000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = _table(spark, points)
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(vectors, vectors.where("vec_id % 600 = 0")).collect()}
    queries = np.arange(0, len(points), 600)
    scores = points[queries] @ points.T
    scores[np.arange(len(queries)), queries] = -np.inf
    best = np.argpartition(-scores, 20, 1)[:, :20]
    recall = np.mean([(q, v) in found for q, own in zip(queries.tolist(), best.tolist()) for v in own])
    assert len(found) == 20 * len(queries) and recall >= 0.9, recall


def test_a_query_in_a_small_list_of_its_own_finds_enough(spark):
    random = np.random.default_rng(0)
    points = np.eye(1, 8) + 0.01 * random.normal(size=(900, 8))
    points[:10] = -np.eye(1, 8) + 1e-5 * random.normal(size=(10, 8))
    vectors = _table(spark, points)
    assert nearest_neighbours(vectors, vectors.where("vec_id = 0")).count() == 20


@pytest.mark.parametrize("ids", [[], [65535], [7] * 20_000, list(range(100)) * 200])
def test_coded_ids_come_back(ids):
    assert decode(encode(np.array(ids, np.int64))).tolist() == ids


def test_damage_is_found():
    n, crc, code = encode(np.arange(1000))[0]
    with pytest.raises(ValueError):
        decode([(n, crc, bytes([code[0] ^ 255]) + code[1:])])


def test_token_files_round_trip(spark):
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {9: "the last words", 1: None, 4: "", 3: "many words " * 9000, -2: "first"}
    docs = spark.createDataFrame([*texts.items(), (None, "no id")], "doc_id long, text string").repartition(3)
    found = read_token_files(spark, write_token_files(docs, definition, 1, new_run_dir(spark, "tokens"))).collect()
    start = 0
    for row, doc_id in zip(sorted(found), sorted(texts), strict=True):
        ids = WordEncoder(definition).encode([texts[doc_id] or ""])[0] + np.array([1], "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc_id, start, len(ids) // 4, ids)
        start += row.n_tokens
