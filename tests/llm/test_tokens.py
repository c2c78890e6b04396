"""Encoding and packing against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest

from regwatch.llm import bpe, packing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizer files")


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, odd_documents, no_documents):
    import tiktoken

    path = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as f:
        library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(f.read()), special_tokens={})
    rng = random.Random(5)
    letters = "aabbst'' ' \n\t  \r.,!12é ñ日本  😀ßÄrevlld\x85"
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(2000)] + [r.text for r in odd_documents.collect()]
    rows = bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and r.decoded == text and r.n_tokens == len(r.ids)
    assert bpe.encode(no_documents, path).count() == 0


def test_pieces_are_whole_and_sequences_have_no_gaps(odd_documents, no_documents):
    from tokenizers import Tokenizer

    path = f"{FOLDER}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    pieces = packing.pack(odd_documents, path, capacity=64, with_ids=True).toPandas()
    for doc_id, own in pieces.sort_values("piece").groupby("doc_id"):
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert np.concatenate(own["ids"].to_list()).tolist() == ids
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert (own["length"][1:] == 64).all() and (len(own) == 1) == (len(ids) <= 64)
        assert own["ids_crc32"].tolist() == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in own["ids"]]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist() and own["length"].sum() <= 64
    assert packing.pack(no_documents, path).count() == 0


def test_best_fit_takes_the_fullest_bin_with_room(spark, monkeypatch, odd_documents):
    assert packing.best_fit([7, 5, 3, 5, 2], 10) == ([0, 1, 0, 1, 2], [0, 0, 7, 5, 0], [10, 10, 2])
    # leftovers of many small groups meet in later rounds
    monkeypatch.setattr(packing, "GROUP_ITEMS", 20)
    texts = [(i, "word " * (i % 50)) for i in range(400)]
    pieces = packing.pack(spark.createDataFrame(texts, "doc_id long, text string"), f"{FOLDER}/byte_bpe_50k.json", 100).toPandas()
    held = pieces.groupby("sequence_id")["length"].sum()
    assert held.max() <= 100 and len(held) <= 1.05 * held.sum() / 100 + 1
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()


def test_the_library_gets_few_words_at_once(monkeypatch):
    import tokenizers

    sizes = []

    class Library:
        @classmethod
        def from_str(cls, text):
            return cls()

        def encode_batch_fast(self, words, add_special_tokens):
            sizes.append(len(words))
            return [type("Found", (), {"ids": [len(w), 7]}) for w in words]

    monkeypatch.setattr(tokenizers, "Tokenizer", Library)
    data = np.frombuffer(" ".join(f"w{'x' * (i % 90)}{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" for i in range(9000)).encode(), np.uint8)
    ids, ends = packing.encoder_of.__wrapped__("").texts(data, np.array([0, len(data)]))
    assert sum(sizes) > packing.WORDS_AT_ONCE >= max(sizes)
    assert ids[::2].sum() == len(data) and (ids[1::2] == 7).all() and ends.tolist() == [0, len(ids)]
