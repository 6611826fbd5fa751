"""Packing: every token in one place, and no more sequences than needed on easy inputs."""

import os

import numpy as np
from tokenizers import Tokenizer

from sentiscope.llm.packing import best_two_fit, pack, token_pieces, token_sequences
from sentiscope.llm.tokens import WordEncoder, read_definition

ODD = ["", " ", "  a", "a  b   c ", "a.\n\n b", "it's, 'll. don't.. x'", "İ. Σ! é, 中文", "<|endoftext|> a", "a <|endoftext|> b<|endoftext|>c d <|endoftext|>", "x" * 5000]


def _definition(name):
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_words_get_the_ids_of_whole_texts():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        for text, ids in zip(ODD, WordEncoder(_definition(name)).encode(ODD)):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_swaps_the_shortest_for_two_that_fit_better():
    counts = np.bincount([6, 3, 2, 2], minlength=11)  # 6 + 3 leaves a gap of 1; 6 + 2 + 2 leaves none
    assert sorted(best_two_fit(counts)[0][0]) == [2, 2, 6]


def test_all_tokens_are_packed_without_gaps(spark):
    texts = [*ODD, None, "the quick brown fox " * 40, "the quick brown fox " * 40]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, offset int")
    pieces = token_pieces(docs, _definition("byte_bpe_50k.json"), 2, size=64)
    packed = pack(pieces, 64)
    rows = sorted(packed.collect(), key=lambda r: (r.sequence_id, r.offset))
    ends = {}
    for row in rows:
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64
    assert len(ends) <= -(-sum(ends.values()) // 64) + 1
    for k, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        ids = WordEncoder(_definition("byte_bpe_50k.json")).encode([text or ""])[0] + np.array([2], "<u4").tobytes()
        assert b"".join(bytes(r.ids) for r in own) == ids
        assert all(r.length == 64 for r in own[1:])
    assert {r.sequence_id: len(r.ids) // 4 for r in token_sequences(packed).collect()} == ends
    assert pack(pieces.limit(0), 64).count() == 0
