"""The whole pipeline over a small made-up corpus."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_keep_columns_and_drop_copies(spark, docs, texts, tmp_path):
    docs.withColumn("n_chars", docs.n).write.parquet(f"{tmp_path}/documents.parquet")
    leaked = " ".join(next(t[1] for t in texts if t[0] == 30).split()[2:16])
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = kept.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) - ids.count(None) == len(set(ids) - {None})
    assert 30 not in ids and 100 in ids and 101 not in ids and 300 not in ids
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(ids)


def _packed(spark, folder, rows):
    """Every packed document's text, put together again from its tokens."""
    spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    tokenizer, texts = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), {}
    for r in corpus_pipeline.run(spark, str(folder)).orderBy("doc_id", "piece").collect():
        texts.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert all(ids[-1] == 0 for ids in texts.values())
    return {i: tokenizer.decode(ids[:-1]) for i, ids in texts.items()}


def test_one_copy_of_a_common_text_is_packed(spark, texts, tmp_path):
    text = next(t[1] for t in texts if t[0] == 100)
    assert _packed(spark, tmp_path, [(i, text) for i in range(1, 13)]) == {1: text}


def test_no_leftovers_of_shared_lines_are_packed(spark, texts, tmp_path):
    lines = next(t[1] for t in texts if t[0] == 100).split("\n")
    own = [next(t[1] for t in texts if t[0] == i).split("\n")[0] for i in range(10, 22)]
    rows = [(i, "\n".join([*lines, line])) for i, line in enumerate(own)]
    assert _packed(spark, tmp_path, rows) == {0: rows[0][1]}


def test_repeated_ids_lose_no_text(spark, texts, tmp_path):
    first, second = (next(t[1] for t in texts if t[0] == i) for i in (100, 307))
    second = second[: len(first)].rpartition(" ")[0] + "."
    docs = spark.createDataFrame([(1, first), (2, first), (2, second), (3, second), (3, second), (None, second), (None, None)], "doc_id long, text string")
    kept = corpus_pipeline.near_copies(spark, docs, str(tmp_path)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(1, first), (2, second), (None, None)], key=str)
