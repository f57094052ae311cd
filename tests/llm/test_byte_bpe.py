"""Byte-level encoding and decoding against the tiktoken library, on texts of many scripts."""

import os
import random

import numpy as np
import pytest
import tiktoken

from mixtape.llm.byte_bpe import SPLIT, ByteEncoder, decode_bytes, encode_and_decode_bytes, encode_bytes, read_ranks
from tests.llm.support import documents, odd_texts

TRICKY = [
    "It's we'LL 'tis don\u2019t 12345 a1b2 3.14 \u00bd \u00b2 \u0661\u0662",
    "<|endoftext|> a  b   c \n d\t\te \n\n f \n",
    " leading, trailing ",
    "a \x1cb \x85c \u00a0d\u2003 e \u3000\u3000f \u200b g",
    "\r\n    if x:\r\n\treturn  -1;\r\n\r\n",
    "=" * 77 + "-" * 130 + " " * 99 + "\n" * 33,
    "ab" * 3000 + "\u4f60\u597d" * 2000 + "aab" * 1111,
    "\U0001f468\u200d\U0001f469\u200d\U0001f467 \u0e2a\u0e27\u0e31\u0e2a\u0e14\u0e35 \ud55c\uae00 e\u0301",
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_equals_the_library(spark, ranks):
    random.seed(8)
    ranges = [(32, 126), (9, 13), (0xA0, 0x24F), (0x370, 0x52F), (0x590, 0x6FF), (0x1E00, 0x206F), (0x3040, 0x30FF), (0x1F300, 0x1F6FF)]
    mixed = ["".join(chr(random.randint(*random.choice(ranges))) for _ in range(60)) for _ in range(1500)]
    texts = [*odd_texts(), *TRICKY, *mixed]
    docs = documents(spark, [(i, text, "a") for i, text in enumerate(texts)])
    found = encode_and_decode_bytes(docs, ranks)
    assert found.columns == [*docs.columns, "token_ids", "decoded"]
    known = library(ranks)
    rows = found.collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == known.encode_ordinary(text), repr(text[:80])
        assert row.decoded == text.encode()
    assert len(rows) == len(texts)


def test_joins_with_any_vocabulary():
    """Windows must grow far where merges depend on what follows; ranks here are drawn at random."""
    random.seed(3)
    for _ in range(60):
        tokens = {bytes([byte]) for byte in range(256)}
        letters = [bytes([x]) for x in b"abc"]
        for _ in range(25):
            letters.append(random.choice(letters) + random.choice(letters))
        tokens |= set(letters)
        ranks = {token: i for i, token in enumerate(sorted(tokens, key=lambda t: (len(t) > 1, random.random())))}
        encoder = ByteEncoder(ranks)
        for _ in range(40):
            data = bytes(random.choices(b"abc", weights=(5, 2, 1), k=random.randint(1, 200)))
            assert encoder.reduce(data) == encoder.merge(data)


def test_separate_steps_and_empty_table(spark, ranks):
    docs = documents(spark, [(1, "two words", "a"), (1, "two words", "a"), (2, None, None)])
    decoded = decode_bytes(encode_bytes(docs, ranks), ranks)
    assert sorted((row.doc_id, bytes(row.decoded)) for row in decoded.collect()) == [(1, b"two words")] * 2 + [(2, b"")]
    assert encode_and_decode_bytes(documents(spark, []), ranks).count() == 0
