"""The corpus pipeline from documents to packed sequences, on rows made up for the test."""

import os

from tokenizers import Tokenizer

import corpus_pipeline

BASE = " ".join(f"word{i}" for i in range(60))


def packed_texts(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("idiot" in (text or ""))) for i, text, _ in rows]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_what_stays_of_a_small_corpus(spark, tmp_path):
    rows = [(1, BASE), (2, f"{BASE} "), (3, f"{BASE} more"), (4, "Write to a@b.org today"), (5, None), (6, ""),
            (7, "its own text"), (7, "another text with the same id")]
    pieces = packed_texts(spark, tmp_path, [(i, text, "en") for i, text in rows])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = sorted((p.doc_id, tokenizer.decode([i for i in p.ids if i])) for p in pieces)
    # of equal texts the longest form stays, of near copies the smallest id
    assert found == [(2, f"{BASE} "), (4, "Write to [EMAIL] today"), (5, ""), (7, "another text with the same id"), (7, "its own text")]


def test_no_documents(spark, tmp_path):
    assert packed_texts(spark, tmp_path, []) == []
