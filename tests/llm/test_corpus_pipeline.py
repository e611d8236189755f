"""The pipeline's stages one after the other, on odd rows."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from made_up_texts import sentence


def test_stages(spark, odd_docs, odd_rows, scratch_dir):
    odd_docs.write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        before, docs = docs, spark.read.parquet(f"{scratch_dir}/{name}")
        kept[name] = Counter(r.doc_id for r in docs.collect())
        if name != "tokens":
            assert docs.dtypes == before.dtypes
    texts = {r[0]: r[1] or "" for r in odd_rows}
    assert set(kept["language"]) == {i for i, t in texts.items() if any(c.isalpha() for c in t)}
    # 77, 84 and 91 differ in whitespace only, 21 and 28 in letter case; 98 has a word more.
    assert set(kept["language"]) - set(kept["exact_dedup"]) == {84, 91}
    assert max(kept["exact_dedup"].values()) == 1
    assert 21 in kept["near_dedup"] and 28 not in kept["near_dedup"]
    assert set(kept["mixing"]) <= set(kept["near_dedup"])
    assert kept["tokens"] == kept["mixing"]
    assert docs.filter("not exact").count() == 0


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some words", None), (2, "12 34", "en"), (3, None, "en"), (4, "más", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in found) == [(1, None), (4, None)]


def test_texts_with_repeated_or_missing_ids_stay(spark, scratch_dir):
    a, b, c, d, e = (sentence(i, 60) for i in range(10, 15))
    rows = [(5, a), (5, b), (5, b), (None, c), (None, c), (None, d), (None, e + "  "), (7, e), (8, e)]
    rows += [(3, b.upper()), (None, d.upper())]
    schema = "doc_id long, text string, lang string, source string"
    docs = spark.createDataFrame([(*r, "en", "s") for r in rows], schema).repartition(3)
    found = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        found[name] = Counter((r.doc_id, r.text) for r in docs.collect())
    assert found["language"] == Counter(rows)
    unique = {(5, a), (5, b), (None, c), (None, d), (7, e), (3, b.upper()), (None, d.upper())}
    assert found["exact_dedup"] == Counter(unique)
    near = found["near_dedup"]
    assert {(5, a), (None, c), (7, e), (3, b.upper())} < set(near)
    assert len(near) == near.total() == 5
    assert set(near) <= set(found["mixing"])


def test_run_of_an_empty_table(spark, no_docs, scratch_dir):
    no_docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_columns_named_like_helpers_survive_and_texts_stay_whole(spark, scratch_dir):
    texts = {i: sentence(i, 40 + i) for i in range(60)}
    names = ["_id", "row", "ROW_", "key", "copy", "found", "digest", "keep_id", "component_id", "copies"]
    rows = [(i, t, "en", f"s{i % 30}", *[f"{name}{i}" for name in names]) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    found = docs.collect()
    assert len(found) >= 30
    for r in found:
        assert r.text == texts[r.doc_id] and [r[n] for n in names] == [f"{n}{r.doc_id}" for n in names]
