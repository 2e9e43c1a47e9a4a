"""All stages of the corpus pipeline on small documents with odd rows and clashing column names."""

from __future__ import annotations

import os
import random

import corpus_pipeline

WORDS = ["river", "stone", "light", "garden", "winter", "letter", "morning", "window", "paper", "silver", "forest", "bridge"]


def _inputs(spark, folder):
    draw = random.Random(11)
    good = [" ".join(draw.choices(WORDS, k=draw.randint(40, 90))) for _ in range(60)]
    bad = ["$$$ " + " ".join(draw.choices(["click", "buy", "free", "!!!"], k=50)) for _ in range(30)]
    texts = good + bad + [None, "", good[0], good[0].upper(), good[1] + " end"]
    rows = [(i, t, ["a", "b", None][i % 3], 7.5, "mine", True) for i, t in enumerate(texts)]
    rows += [(None, good[2] + " more words than before", "a", 7.5, "mine", True), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double, text_sha256 string, kept boolean")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(i, int(i < 60)) for i in range(90) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(os.path.join(folder, "labels.parquet"))
    return docs


def test_stages_keep_good_documents_once_with_their_own_columns(spark, scratch):
    docs = _inputs(spark, scratch)
    stages = dict(corpus_pipeline.STAGES)
    for name in ("quality", "exact duplicates", "near duplicates", "source mix"):
        kept = stages[name](spark, docs, scratch)
        assert kept.columns == docs.columns
        path = os.path.join(scratch, name.replace(" ", "_"))
        kept.write.parquet(path)
        docs = spark.read.parquet(path)
        rows = docs.collect()
        assert all((r["score"], r["text_sha256"], r["kept"]) == (7.5, "mine", True) for r in rows)
        ids = [r["doc_id"] for r in rows]
        if name == "quality":
            assert set(range(60)) <= set(ids) and not set(range(60, 90)) & set(ids)
        elif name == "exact duplicates":
            assert sorted(i for i in ids if i is not None and i < 60) == list(range(60)) and not {92, 93} & set(ids)
        elif name == "near duplicates":
            assert 94 not in ids and 1 in ids and None in ids


def test_run_packs_all_kept_documents(spark, scratch):
    _inputs(spark, scratch)
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.columns[:3] == ["doc_id", "start", "length"]
    assert packed.where("length > 1024").count() == 0 and packed.count() > 0
