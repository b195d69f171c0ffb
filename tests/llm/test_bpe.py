"""Token ids and counts against the tokenizers library's own answers."""

import hashlib
import os

import numpy as np
import pytest

from shopledger.llm.bpe_counts import _counter, count_tokens, document_token_counts
from shopledger.llm.bpe_encoding import codec, document_token_digests, encode_and_decode
from shopledger.llm.vocabulary import read_definition

tokenizers = pytest.importorskip("tokenizers")

# Made up for the test: odd white space, signs, scripts, long runs and special strings.
TEXTS = [
    "", " ", "a", "The quick brown fox, it's 2024!", "ÉCOLE Straße ΣΊΣΥΦΟΣ ΟΔΟΣ İstanbul", "a\x1cb c d​e",
    "x<|endoftext|>y <|startoftext|>", "<|endoftext|>", "<|endoftext", "école é", "नमस्ते दुनिया १२३", "漢字かな交じり文", "🙂🙂👩‍👩‍👧",
    "'s't're don't we'll I'd'd ''ll", "a" * 3000, "abcdefghij" * 500, "-=" * 900, "That*** this*** &&&the%%%", "½ ² ٣ Ⅷ", "\x00\x01", "tab\tnew\nline\r\n",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return tokenizers.Tokenizer.from_file(tokenizer_file)


@pytest.mark.parametrize("text", TEXTS)
def test_ids_and_counts_equal_the_library(tokenizer_file, library, text):
    want = library.encode(text, add_special_tokens=False).ids
    definition = read_definition(tokenizer_file)
    ids = codec(definition).encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == want
    assert codec(definition).decode(ids) == library.decode(want, skip_special_tokens=False)
    assert _counter(definition)(text) == (len(want),)


def test_documents_equal_the_library(spark, data_root, tokenizer_file, library):
    folder = os.path.join(data_root, "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    digests = {r.doc_id: r for r in document_token_digests(spark, folder, tokenizer_file).collect()}
    counts = {r.doc_id: r for r in document_token_counts(spark, folder, tokenizer_file).collect()}
    assert set(digests) == set(counts) == set(texts)
    for doc, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert digests[doc].n_tokens == counts[doc].n_tokens == len(ids)
        assert digests[doc].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digests[doc].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
        assert counts[doc].n_bytes == len(text.encode()) and counts[doc].over_limit == (len(ids) > 2048)


def test_odd_tables(spark, tokenizer_file):
    rows = [(None, None, "x"), (1, "a b", "y"), (1, "a b", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    assert sorted(r.n_tokens for r in count_tokens(docs, tokenizer_file).collect()) == [0, 2, 2]
    assert encode_and_decode(docs, tokenizer_file, keep=("doc_id", "n_tokens")).columns == ["doc_id", "n_tokens", "ids", "decoded"]
    assert encode_and_decode(docs.limit(0), tokenizer_file).count() == 0
