"""The corpus pipeline as a whole, on made-up documents with columns named like its own."""

import random

import corpus_pipeline
from tests.llm.test_classifiers import WORDS, sentences

EXTRA = {"score": "x", "predicted": 5, "lang_pred": "y", "copy": 9, "_kept": 1, "bits": None}


def folder(spark, path):
    rng = random.Random(3)
    rows = [(lang, f"{t}.\n{t.title()}") for lang in WORDS for t in sentences(lang, 40, "pipeline")]
    rows += [(None, "$$$ " * rng.randint(50, 90)) for _ in range(40)] + [("en", None), ("en", ""), (None, "123 456")]
    docs = [(i, t, lang, rng.choice(["web", "books", None]), *EXTRA.values()) for i, (lang, t) in enumerate(rows)]
    docs += [docs[5]] * 3 + [(1000 + i, *docs[7][1:]) for i in range(5)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, score string, predicted int, "
                                "lang_pred string, copy int, _kept int, bits string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(not (t or "$").startswith("$"))) for i, (_, t) in enumerate(rows)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_every_stage_keeps_extra_columns(spark, tmp_path):
    where = folder(spark, tmp_path)
    docs = spark.read.parquet(f"{where}/documents.parquet")
    given = {tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, where).checkpoint()
        rows = [tuple(r) for r in docs.collect()]
        assert docs.columns == ["doc_id", "text", "lang", "source", *EXTRA] and given.issuperset(rows) and len(rows) > 50, name
        if name == "near-duplicates":
            ids = [r[0] for r in rows]
            assert len(ids) == len(set(ids)) and max(ids) < 1000


def test_whole_run(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, folder(spark, tmp_path)).collect()
    assert {r.doc_id for r in pieces} < set(range(160)) and all(r.length > 0 for r in pieces)
