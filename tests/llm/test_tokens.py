"""Token counts and token files agree with the tokenizers library."""

from __future__ import annotations

import zlib

import numpy as np
from corpus_rows import TOKENIZERS, odd_documents
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leaselake.llm.token_counts import TokenCounter, count_tokens
from leaselake.llm.token_files import TokenFile, WordEncoder, read_checksums, write_tokens

WORDS, BYTES = f"{TOKENIZERS}/word_bpe_49k.json", f"{TOKENIZERS}/byte_bpe_50k.json"
PIECES = st.sampled_from([*"aé1³!'|\t\n \x00\x1c", "  ", " \n", "The", "'s", "'re", "<|endoftext|>", "e\u0301", "Σ", "🙂", "日本", "\r\n", "ing", "foo,"])
TEXTS = st.lists(PIECES, max_size=14).map("".join)


def ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_any_text_has_the_librarys_tokens(text):
    counter, encoder = TokenCounter.__new__(TokenCounter), WordEncoder.__new__(WordEncoder)
    counter.__dict__, encoder.__dict__ = COUNTER.__dict__, ENCODER.__dict__
    assert counter.count(text) == len(COUNT_LIBRARY.encode(text, add_special_tokens=False).ids)
    assert np.frombuffer(encoder(text), encoder.dtype).tolist() == ENCODE_LIBRARY.encode(text, add_special_tokens=False).ids


COUNTER, ENCODER = TokenCounter(WORDS), WordEncoder(BYTES)
COUNT_LIBRARY, ENCODE_LIBRARY = Tokenizer.from_file(WORDS), Tokenizer.from_file(BYTES)


def test_counts_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = count_tokens(docs, TOKENIZERS, limit=100)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    expected = []
    for row in docs.collect():
        n = len(ids(WORDS, row.text))
        expected.append((row.doc_id, len((row.text or "").encode()), n, n > 100))
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)


def test_files_hold_the_stream_in_order(spark, scratch):
    docs = odd_documents(spark)
    index = write_tokens(docs, scratch, BYTES, sequence_length=16)
    found = read_checksums(index).collect()
    rows = [(r.doc_id, ids(BYTES, r.text) + [0]) for r in docs.collect()]
    assert len(found) == len(rows)
    keyed = lambda i: (i is not None, i or 0)
    found.sort(key=lambda r: r.start)
    assert [keyed(r.doc_id) for r in found] == sorted(keyed(i) for i, _ in rows)
    at = 0
    for row in found:
        assert row.start == at
        at += row.n_tokens
        assert (row.n_tokens, row.ids_crc32) in {(len(t), zlib.crc32(np.array(t, "<u4").tobytes())) for i, t in rows if i == row.doc_id}


def test_sequences_are_read_in_place_and_masked(spark, scratch):
    docs = spark.createDataFrame([(i, "a b c d e " * i) for i in range(40)], "doc_id long, text string").coalesce(1)
    index = write_tokens(docs, scratch, BYTES, sequence_length=8)
    for row in index.groupBy("file").agg({"at": "max"}).collect():
        file = TokenFile(row.file)
        ends = index.where(index.file == row.file).selectExpr("max(at + n_tokens)").first()[0]
        table = file.file.read_all()
        mask = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table.column("mask").chunks])
        assert mask.sum() == ends and mask[:ends].all() and len(mask) - ends < 8
        assert not file.ids(0, 5).flags.owndata


def test_empty_table(spark, scratch):
    empty = odd_documents(spark).limit(0)
    assert count_tokens(empty, TOKENIZERS).collect() == []
    assert read_checksums(write_tokens(empty, scratch, BYTES)).collect() == []
