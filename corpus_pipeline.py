"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last returns the places of their tokens.
A stage's result is stored as Parquet and read back as the next one's input, so
a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import jobs, language, mixing, packing, quality, simhash
from clickpath.session import scratch_path

#: A language prediction below this is no better than a guess.
LEAST_CONFIDENCE = 0.25


def _under_plain_names(docs: DataFrame, work: Callable[..., DataFrame]) -> DataFrame:
    """Apply ``work`` to ``docs`` with its columns numbered, so that none clashes with what the work adds.

    ``work`` also gets the new name of every column.  The result has the columns of ``docs``.
    """
    names = {name: f"_{i}" for i, name in enumerate(docs.columns)}
    return work(docs.toDF(*names.values()), names).select(*names.values()).toDF(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on their labels, rejects.

    NULL and empty texts are scored like any other; repeated rows share their fate.
    A document without a label, or with one of several, is judged by its text alone.
    """
    model = jobs.quality_model(docs, jobs.table(spark, sf_dir, "labels"))
    return _under_plain_names(docs, lambda plain, names: quality.score(
        plain, model, names["text"], keep=tuple(names.values())).filter("predicted = 1"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told.

    Those are texts that are NULL or have no letter, and texts that fit no language better
    than a guess.  Rows with a NULL ``lang`` teach nothing but are judged; repeated rows share their fate.
    """
    model = language.learn(docs)
    told = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_CONFIDENCE)
    return _under_plain_names(docs, lambda plain, names: language.identify(
        plain, model, names["text"], keep=tuple(names.values())).filter(told))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Wordless and NULL texts are one group.  Of rows that repeat an id one stays; rows
    without an id all stay.
    """
    return _under_plain_names(docs, lambda plain, names: simhash.drop_near_duplicates(
        plain, names["doc_id"], names["text"], shingle_words=3, max_bits=3))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that large sources outweigh small ones less; shuffle.

    A NULL source is a source of its own.  Texts play no part, so empty ones are mixed like others.
    """
    return _under_plain_names(docs, lambda plain, names: mixing.mix(
        plain, id_col=names["doc_id"], source_col=names["source"], temperature=0.5))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences.

    A NULL or empty text is a document of one token.  Repeated rows are packed as often
    as they come.  Only ids and places leave this stage.
    """
    return packing.pack_documents(docs.select("doc_id", "text"))


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near-duplicates", one_of_each_group),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        result = stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
