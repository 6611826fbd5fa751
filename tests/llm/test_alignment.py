"""Aligned tokens against both tokenizers on whole texts and a plain comparison of offsets."""

import os
import re
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from sentiscope.llm.alignment import COUNTS, Csr, align_tokens, product, with_link_counts
from sentiscope.llm.tokens import read_definition

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    "The quick brown fox, jumping over internationalisation.", "  two  spaces \n\nand lines\nhere ", "中文字符和日本語のテキスト", "🙂🙃 é́ ǅ",
    "<s>plain</s> <|endoftext|> <0x41> <unk>", "a▁b is not kept", "", None, " ", "\n", "\nline", "tab\tand\x00zero", "x" * 3000, "word " * 3000, "The quick brown fox",
]


def _plain_alignment(text, a, b):
    """Groups as lists of ids, and linked pairs of ids."""
    if not text:
        return [], []
    symbols = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = {chr(c): c for c in symbols} | {chr(256 + k): c for k, c in enumerate(c for c in range(256) if c not in symbols)}
    a_tokens = [(k, bytes(table[c] for c in a.id_to_token(k))) for k in a.encode(" " + text, add_special_tokens=False).ids]
    b_tokens = []
    for k in b.encode(text):
        piece = b.id_to_piece(k)
        b_tokens.append((k, bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()))
    if {b"".join(x for _, x in tokens) for tokens in (a_tokens, b_tokens)} != {(" " + text).encode()}:
        return [], []
    a_ends, b_ends = ({int(end): k for end, (k, _) in zip(np.cumsum([len(x) for _, x in t]), t)} for t in (a_tokens, b_tokens))
    groups, start = [], 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        groups.append([[k for at, k in sorted(ends.items()) if start < at <= end] for ends in (a_ends, b_ends)])
        start = end
    return groups, [(a_ends[end], b_ends[end]) for end in sorted(a_ends.keys() & b_ends.keys())]


def test_alignment_equals_whole_texts(spark):
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    b = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [_plain_alignment(text, a, b) for text in TEXTS]
    totals = Counter(link for _, links in plain for link in links)
    most = {}
    for (_, k), n in totals.items():
        most[k] = max(most.get(k, 0), n)

    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    aligned = align_tokens(docs, read_definition(f"{FOLDER}/byte_bpe_50k.json"), model)
    rows = sorted(with_link_counts(aligned).collect())
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    for row, text, (groups, links) in zip(rows, TEXTS, plain):
        assert row.groups == ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups), text
        assert row.n_a == sum(len(one) for one, _ in groups) and row.n_b == sum(len(other) for _, other in groups)
        assert (row.n_groups, row.n_links, row.n_shared) == (len(groups), len(links), sum(len(one) * len(other) for one, other in groups))
        assert row.count_sum == sum(totals[link] for link in links)
        assert row.n_best == sum(totals[link] == most[link[1]] for link in links)
    assert with_link_counts(aligned.limit(0)).count() == 0
    assert sum(getattr(rows[5], c) for c in COUNTS) == 0


def test_sparse_product_equals_a_dense_one():
    random = np.random.default_rng(0)
    one, other = random.random((40, 25)) < 0.2, random.random((25, 30)) < 0.3
    sparse = [Csr(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1]) for m in (one, other)]
    found = np.zeros((40, 30), int)
    for rows, columns, values in product(*sparse):
        found[rows, columns] = values
    assert (found == one.astype(int) @ other.astype(int)).all()
    assert (sparse[0].transposed(25).columns == np.nonzero(one.T)[1]).all()
