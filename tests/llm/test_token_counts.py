"""Token counts equal the tokenizer's own on whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from ledgerflow.llm.token_counts import count_huge, count_tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
PIECES = ["the", "Lowercase", "don't", " ", "\n", "\t", " ", "é", "é", "́", "ß", "İ", "Σ", "漢字", "12345", "***", "<|endoftext|>", "<|start", "\x1c", "x", "!?", "  ", "'ll", " "]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def expected(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def test_chunks_join_at_stable_boundaries(tokenizer):
    rng = random.Random(2)
    for k in range(150):
        text = "".join(rng.choice(PIECES) + (" " if rng.random() < 0.6 else "") for _ in range(rng.randint(1, 400)))
        assert count_huge(tokenizer, text, rng.choice([20, 90, 300]), rng.choice([4, 30])) == expected(tokenizer, text), text
    for text in ("x" * 5000, "ab " * 3000, "x" * 700 + " yes no " * 60 + "z" * 900):
        assert count_huge(tokenizer, text, 100, 20) == expected(tokenizer, text)


def test_counts_of_all_documents(spark, tokenizer):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choice(PIECES) for _ in range(rng.choice([3, 40, 900]))), 1) for i in range(200)]
    rows += [(200, None, 1), (201, "", 1), (5, rows[5][1], 1), (None, "a b", 1), (202, "word " * 5000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = count_tokens(docs, PATH, huge=1000, overlap=40).collect()
    want = [(i, len((t or "").encode()), expected(tokenizer, t)) for i, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert count_tokens(docs.limit(0), PATH).count() == 0
