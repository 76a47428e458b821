"""Jobs over a folder of corpus tables: ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import (
    chat,
    language,
    licenses,
    mixing,
    nearest,
    negatives,
    packing,
    phrases,
    quality,
    simhash,
    tokens,
    vectors,
    warc,
)
from clickpath.session import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(parts: int):
    """A fixed split of documents by the CRC-32 of their id's text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, at most three differing bits."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned on two of three folds."""
    docs = table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    model = language.learn(docs.filter(~held_out))
    return language.identify(docs.withColumn("held_out", held_out), model, keep=("doc_id", "held_out"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned on three of four folds of the labels."""
    docs = table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    model = quality_model(docs.filter(~held_out), table(spark, data_dir, "labels"))
    return quality.score(docs.withColumn("held_out", held_out), model, keep=("doc_id", "held_out"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Learn from the documents that have a quality label.

    Texts are measured before the join, so only their statistics are shuffled.
    """
    return quality.fit(quality.measure(docs).join(labels.select("doc_id", "quality").dropna(), "doc_id"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with sources brought closer together: shares follow the square
    root of their sizes, and the size of the corpus stays the same in expectation."""
    return mixing.mix(table(spark, data_dir, "documents"), temperature=0.5)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document.

    ``n_base``, ``first_word`` and ``last_word`` (number, first and last start) and
    ``base_labels`` are about the phrases that are always reported; ``labels`` has
    all detections.  ``score`` is the strength of the clearest notice.
    """
    found = licenses.scan(table(spark, data_dir, "documents"))
    base = F.filter("detections", lambda d: d["always"])
    starts = F.transform(base, lambda d: d["start"])
    label = lambda d: d["label"]
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(base, label)))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_distinct(F.transform("detections", label)))).alias("labels"),
        (F.coalesce(F.array_max(F.transform("detections", lambda d: d["priority"])), F.lit(0)) / 6.0).alias("score"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows by turn, and digest what is read back from the result."""
    record = F.to_variant_object(F.struct("role", "text"))
    whole = chat.conversations(turns, record).select("conv_id", chat.render(F.col("turns")).alias("segments"))
    back = whole.select("conv_id", chat.formatted(F.col("segments")).alias("formatted"),
                        chat.loss_text(F.col("segments")).alias("loss"))
    back = back.select("*", chat.parse(F.col("formatted")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    return nearest.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, then read every record back."""
    root = scratch_path(spark, "archive")
    warc.write_archive(table(spark, data_dir, "pages"), root, revisit_from=0)
    return warc.read_archive(spark, root).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of vectors with a cosine of 0.9 or more."""
    return vectors.near_duplicates(table(spark, data_dir, "embeddings"), threshold=0.9)


def hard_negatives(rows: DataFrame) -> DataFrame:
    """Up to five hard negatives for each of the five best matches of every hundredth vector."""
    return negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return tokens.count_tokens(table(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.collocations(table(spark, data_dir, "documents"))
