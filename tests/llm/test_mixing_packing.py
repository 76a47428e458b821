"""Mixture shares, repeatable draws and packing as an exact round trip.  Texts are made up."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpath.llm import mixing, packing


def test_thresholds_are_poisson_sums(spark):
    for rate in (0.0, 0.3, 4.0, 16.0):
        sums = spark.range(1).select(mixing.poisson_thresholds(F.lit(rate))).first()[0]
        want = np.cumsum([math.exp(-rate) * rate**k / math.factorial(k) for k in range(40)])
        assert np.allclose(sums[:40], want)


def test_sources_reach_their_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 8, "big").when(F.col("id") % 10 < 9, "small").alias("source"),
        F.lit(7).alias("copy"))
    out = mixing.mix(docs, {"big": 0.2, "small": 0.3, None: 0.5}, total=40_000)
    rows = out.collect()
    shares = Counter(r.source for r in rows)
    assert abs(len(rows) - 40_000) < 1000
    for source, weight in (("big", 0.2), ("small", 0.3), (None, 0.5)):
        assert abs(shares[source] / len(rows) - weight) < 0.01
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(3), {"big": 0.2, "small": 0.3, None: 0.5}, total=40_000).collect())
    per_doc = Counter(r.doc_id for r in rows if r.source == "small")  # mean 4
    counts = np.bincount([per_doc[i] for i in range(30_000) if i % 10 == 8])
    assert abs(counts[0] / 3000 - math.exp(-4)) < 0.01 and abs(counts[4] / 3000 - math.exp(-4) * 4**4 / 24) < 0.03
    big_rate = mixing.mix(docs.filter("source = 'small'"), total=150_000).count()  # mean 50: several draws each
    assert abs(big_rate - 150_000) < 2500


def test_copies_invert_the_poisson_distribution(spark):
    """Every document's copies against sums of probabilities up to its uniform number."""
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "a").alias("source"))
    rates = {r.source: r.rate for r in mixing.source_rates(docs, {"a": 1.0, None: 3.0}).collect()}
    got = Counter(r.doc_id for r in mixing.mix(docs, {"a": 1.0, None: 3.0}, seed=4).collect())
    for r in docs.select("*", mixing.uniform(F.col("doc_id"), F.col("source"), F.lit(4), F.lit(1)).alias("u")).collect():
        copies, p = 0, math.exp(-rates[r.source])
        total = p
        while total <= r.u:
            copies += 1
            p *= rates[r.source] / copies
            total += p
        assert got[r.doc_id] == copies


def test_mixing_nothing(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, source string")
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.mix(docs, {"b": 1.0}).count() == 0


TEXTS = ["", None, "plain words and more words", "two  spaces", " leading", "trailing ", "line\nbreak \n here", "tab\tand nbsp x  y",
         "it's we'll", "a <|endoftext|> b", "<|endoftext|>", "naïve Größe 北京 12345 ...", "x" * 5000, "word " * 30_000]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_packing_round_trip(spark, ranks):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choices("lorem ipsum dolor sit amet, consectetur".split(), k=rng.randint(0, 900))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, ranks).collect()
    ids = {i: np.array(reference.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in enumerate(texts)}
    at, sequences = Counter(), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == at[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        at[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert all(at[i] == len(x) for i, x in ids.items())
    padding = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
        padding += 0 if end.bit_count() == 1 else 2048 - end
    assert padding < 0.06 * sum(map(len, ids.values()))


def test_packing_repeated_rows_and_nothing(spark, ranks):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (None, "same")], "doc_id long, text string")
    rows = packing.pack_documents(docs, ranks).collect()
    assert len(rows) == 3 and len({(r.sequence_id, r.offset) for r in rows}) == 3
    assert packing.pack_documents(docs.limit(0), ranks).count() == 0
