"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint is a 64-bit majority vote over the hashes of its word
shingles.  Documents whose fingerprints differ in few bits are linked, and the
connected groups of links are the groups of near-duplicates.

Links are found with deletion variants.  Of ``max_bits`` differing bits spread
over few segments, at least one segment holds at most one.  So each
fingerprint is indexed under every segment with one bit left out; fingerprints
that share such a variant are compared.  Equal fingerprints are merged before,
and a variant shared by very many is compared in blocks of bounded size, each
pair of blocks in a task of its own.  A block yields a spanning forest of its
links, not all its pairs: groups come out whole and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.batches import map_rows, runs
from clickpath.operators.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints of one variant that a task compares with each other at most.
BLOCK = 4096


def _votes(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first."""
    total = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return total


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 (seed 42) of all word shingles, repeats included.

    Letters A-Z are lower-cased and words end at ASCII white space.  A text with
    fewer words than a shingle has its whole word sequence as the only shingle;
    NULL and wordless texts have fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(line, 42)
    starts = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[a:b], 42) for a, b in zip(starts[:-shingle_words].tolist(), (starts[shingle_words:] - 1).tolist())),
        np.uint64, len(words) - shingle_words + 1)
    return int(np.packbits(2 * _votes(hashes) > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One (id, ``bits``) row per document; ``bits`` is the fingerprint as a signed long."""
    def of(ids, texts):
        for i, text in zip(ids, texts):
            value = fingerprint(text, shingle_words)
            yield i, value - (1 << 64) if value >> 63 else value

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), of, f"`{id_col}` {kind}, bits long")


def _variants(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(``bits``, ``variant``, ``place``): every segment with one bit left out.

    ``place`` numbers the bit that is left out, so ``variant`` and ``place``
    together name a bucket.
    """
    segments = max_bits // 2 + 1
    width = BITS // segments
    masks = []
    for s in range(segments):
        low, high = s * width, BITS if s == segments - 1 else (s + 1) * width
        segment = (1 << high) - (1 << low)
        masks += [segment & ~(1 << b) for b in range(low, high)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    places = F.array(*(F.struct(F.lit(i).cast("short").alias("place"), F.lit(m).cast("long").alias("mask"))
                       for i, m in enumerate(signed)))
    return distinct.select("bits", F.explode(places).alias("v")).select(
        "bits", F.col("bits").bitwiseAND(F.col("v.mask")).alias("variant"), F.col("v.place").alias("place"))


def _forest(bits: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever links of at most ``max_bits`` connect."""
    left = bits
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found = left[near]
                left = left[~near]
                frontier.extend(found)
                yield from ((int(at), int(x)) for x in found)


def links(distinct: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """(``src``, ``dst``) links of at most ``max_bits`` between distinct ``bits``,
    enough of them to connect every pair that the full set connects."""
    # Each fingerprint becomes dozens of rows, so they are spread out before.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = _variants(distinct.repartition(tasks), max_bits)
    shared = variants.groupBy("variant", "place").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("bits"), blocks.cast("long")).cast("int")
    pairs = (
        # Spark sizes the variants by the fingerprints before they multiplied, and would broadcast them.
        variants.join(shared.hint("merge"), ["variant", "place"])
        .select("variant", "place", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("variant", "place", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "bits")
    )
    keys = ["variant", "place", "a", "b"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, keys):
            columns = [table.column(k).to_numpy() for k in keys]
            bits = table.column("bits").to_numpy().view(np.uint64)
            new = np.ones(len(bits), bool)
            new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
            starts = np.flatnonzero(new)
            ends = np.append(starts[1:], len(bits))
            two = starts[ends - starts == 2]
            two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= max_bits]
            found = [np.stack([bits[two], bits[two + 1]], axis=1)]
            for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
                forest = list(_forest(bits[s:e], max_bits))
                if forest:
                    found.append(np.array(forest, np.uint64))
            edges = np.unique(np.sort(np.concatenate(found).view(np.int64), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["src", "dst"])

    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints connect through links of at most ``max_bits``.

    Returns one row per row of ``docs``: its id, ``fingerprint`` as 16 hex
    digits, and ``component_id``, the smallest id of its group (itself if
    nothing is near).  Wordless and NULL texts share fingerprint 0 and so are
    one group, together with what lies near it.  NULL ids are kept as rows and
    never name a group with other ids in it.  Other columns are ignored.
    """
    from clickpath.session import checkpoint_root

    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min(id_col).alias("first"))
    groups = connected_components(links(distinct, max_bits)).select(F.col("node").alias("bits"), "label")
    known = distinct.join(groups, "bits", "left").select("bits", "first", F.coalesce("label", "bits").alias("label"))
    smallest = known.groupBy("label").agg(F.min("first").alias("component_id"))
    return marked.join(known.join(smallest, "label").select("bits", "component_id"), "bits").select(
        id_col, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Columns stay as they are.  Of rows that repeat a kept id one stays, any of them if
    they differ.  Rows with a NULL id all stay, as no group can name them.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    kept = groups.filter(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("_kept")).distinct()
    nameless = docs.sparkSession.range(1).select(F.lit(None).cast(docs.schema[id_col].dataType).alias("_kept"))
    single = docs.join(kept.unionByName(nameless), docs[id_col].eqNullSafe(F.col("_kept")), "left_semi")
    again = docs.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_again")).count().filter("count > 1").select("_again")
    if again.isEmpty():  # as a rule; texts then needn't be shuffled by id
        return single
    return single.join(again, single[id_col].eqNullSafe(F.col("_again")), "left_anti").unionByName(
        single.join(again, single[id_col] == F.col("_again"), "left_semi").dropDuplicates([id_col]))
