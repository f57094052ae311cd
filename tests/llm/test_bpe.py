"""Encoding and decoding against the tokenizers library, on texts of many scripts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from mixtape.llm.bpe import decode, encode, encode_and_decode, read_vocabulary
from tests.llm.support import documents, odd_texts

TRICKY = [
    "It's we'LL 'tis don\u2019t 12345 a1b2 3.14 \u00bd \u00b2 \u0661\u0662",
    "<|startoftext|>Hello<|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "S0 S1 s0 \u03a3\u0391\u03a3 \u03a3 \u1e9e \u0130 \ufb01 \u01c5",
    "na\u00efve nai\u0308ve \u1112\u1161\u11ab \ud55c\uae00 \u4f60\u597d\u4e16\u754c \u0e2a\u0e27\u0e31\u0e2a\u0e14\u0e35",
    "a\u00a0b\u2003c\u3000d\u0085e\u200bf\u2028g\x0bh\x1ci\ufeffj",
    "aaaaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!! ..... \U0001f600\U0001f600 \U0001f468\u200d\U0001f469",
    "http://example.org/a?b=c&d=%20 #tag @user x_y_z __init__ C++ \\n {json: [1,2]}",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_equals_the_library(spark, path):
    random.seed(8)
    ranges = [(32, 126), (9, 13), (0xA0, 0x24F), (0x370, 0x52F), (0x590, 0x6FF), (0x1E00, 0x206F), (0x3040, 0x30FF), (0x1F300, 0x1F6FF)]
    mixed = ["".join(chr(random.randint(*random.choice(ranges))) for _ in range(60)) for _ in range(1500)]
    texts = [*odd_texts(), *TRICKY, *mixed]
    vocabulary = read_vocabulary(path)
    docs = documents(spark, [(i, text, "a") for i, text in enumerate(texts)])
    found = decode(encode(docs, vocabulary), vocabulary).select("doc_id", "token_ids", "decoded").collect()
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids, repr(texts[row.doc_id][:80])
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert len(found) == len(texts)


def test_one_step_equals_two(spark, path):
    vocabulary = read_vocabulary(path)
    docs = documents(spark, [(i, text, "a") for i, text in enumerate([*odd_texts(), *TRICKY])])
    two = decode(encode(docs, vocabulary), vocabulary)
    assert sorted(encode_and_decode(docs, vocabulary).collect()) == sorted(two.collect())


def test_empty_table(spark, path):
    vocabulary = read_vocabulary(path)
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).count() == 0
