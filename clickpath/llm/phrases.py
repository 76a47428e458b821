"""Mining collocations: phrases whose words go together far more often than chance.

Counts are kept as *stripes*: a phrase's first word keys a counter of the words that follow it.
Stripes merge by adding their counters entry by entry.  A mapper has no more stripes than
frequent words, however many phrases those begin.

Mappers build stripes over a few MB of text; Spark merges them as rows of first word, next
words and count, so the stripe of a very common word is spread over many tasks.  Nearly
all phrases are rare, and those never enter a stripe: a first pass counts the codes of pairs
and triples of words, which take two to four bytes each, and leaves a bitmap of fixed size that
marks the frequent ones.  A longer phrase can't be more frequent than its parts, so
only phrases of marked pairs and triples are counted.  A rare phrase that shares a code or a bit
with a frequent one is counted too, and then found to be rare, so results are exact,
whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm.batches import runs
from clickpath.session import scratch_path

LONGEST = 5
#: Stands between pieces; no UTF-8 text holds this byte.
MARK = b"\xff"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(UPPER + BREAKS + b"\t", UPPER.lower() + MARK * len(BREAKS) + b" ")
SPACING = re.compile(rb"[ \xff]")
#: Bytes of text worked on at a time, and stripe entries held before they are passed on.
BYTES_AT_ONCE = 1 << 22
ENTRIES_HELD = 300_000
#: Bits of the bitmap of frequent phrases.
BITS = 1 << 26
#: Codes counted at a time, and codes that a mapper holds before it passes them on.  Sorting them takes
#: some 60 bytes each.
CODES_PER_SHARE = 1 << 22
CODES_HELD = 1 << 21
#: Odd numbers by which the words of a pair or triple are weighed in its code.
WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
STRIPE = pa.schema([("lang", pa.string()), ("prefix", pa.string()), ("next", pa.list_(pa.string())),
                    ("times", pa.list_(pa.int64()))])


def words_of(data: bytes, carried: int = LONGEST - 1) -> Iterator[tuple[list[bytes], int]]:
    """The words of ``data`` in parts, with marks between pieces.

    Each part starts with the last words of the one before; the number says how many,
    so that phrases across the cut are found, and none twice.
    """
    start, tail = 0, []
    while start < len(data):
        cut = SPACING.search(data, start + BYTES_AT_ONCE)
        end = cut.start() if cut else len(data)
        words = tail + data[start:end].replace(MARK, b" " + MARK + b" ").split()
        yield words, len(tail)
        start, tail = end, words[-carried:]


def _count_words(stripes: dict, words: list[bytes], seen: int) -> None:
    new = Counter(words[seen:])
    new.pop(MARK, None)
    stripes[b""].update(new)
    stripes[b""][None] += new.total()


def codes_of(words: list[bytes], lang: bytes) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Codes of the pairs and triples that start at each word, and which of them hold no mark."""
    code = np.fromiter(map(crc32, words, repeat(crc32(lang + b" "))), np.uint64, len(words))
    word = ~np.fromiter(map(MARK.__eq__, words), bool, len(words))
    out = {}
    for size in (2, 3):
        count = max(len(words) - size + 1, 0)
        total, whole = np.full(count, size, np.uint64), np.ones(count, bool)
        for i in range(size):
            total += code[i:count + i] * WEIGHTS[i]
            whole &= word[i:count + i]
        out[size] = total ^ (total >> np.uint64(29)), whole
    return out


def _count_phrases(stripes: dict, words: list[bytes], seen: int, lang: bytes, bitmap: np.ndarray) -> None:
    """Count the phrases of which every pair and triple is in ``bitmap``."""
    known = {}
    for size, (code, whole) in codes_of(words, lang).items():
        at = code % np.uint64(8 * len(bitmap))
        known[size] = whole & ((bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
    run = known[2]
    for size in range(2, LONGEST + 1):
        if size > 2:  # a phrase is frequent only if the one without its last word and its last triple are
            count = max(len(words) - size + 1, 0)
            run = run[:count] & known[3][size - 3:size - 3 + count]
        for i in np.flatnonzero(run).tolist():
            if i + size > seen:
                stripes[words[i]][b" ".join(words[i + 1:i + size])] += 1


def _emit(lang: str, stripes: dict) -> pa.RecordBatch:
    flat = [word for stripe in stripes.values() for word in stripe]
    times = [n for stripe in stripes.values() for n in stripe.values()]
    edges = pa.array(np.cumsum([0, *map(len, stripes.values())]), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(stripes)), pa.array(list(stripes), pa.binary()).cast(pa.string()),
         pa.ListArray.from_arrays(edges, pa.array(flat, pa.binary()).cast(pa.string())),
         pa.ListArray.from_arrays(edges, pa.array(times, pa.int64()))], schema=STRIPE)


def parts_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes], int]]:
    """The words of a batch of ``lang`` and ``text``, a few MB of one language at a time."""
    by_lang = defaultdict(list)
    for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
        by_lang[lang].append(text)
    for lang, found in by_lang.items():
        for words, seen in words_of("\n".join(found).encode().translate(PLAIN)):
            yield lang, words, seen


def stripes_of(texts: DataFrame, bitmap: np.ndarray | None = None) -> DataFrame:
    """Merged stripes of ``texts`` (``lang``, ``text``): ``lang``, ``prefix``, ``next`` and ``f``.

    With a bitmap, of the phrases that it lets through; else of single words, whose
    prefix is empty.  Their row without a next word has their total.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, dict] = defaultdict(lambda: defaultdict(Counter))
        for batch in batches:
            for lang, words, seen in parts_by_language(batch):
                stripes = held[lang]
                if bitmap is None:
                    _count_words(stripes, words, seen)
                else:
                    _count_phrases(stripes, words, seen, lang.encode(), bitmap)
                if sum(map(len, stripes.values())) > ENTRIES_HELD:
                    yield _emit(lang, held.pop(lang))
        for lang, stripes in held.items():
            if stripes:
                yield _emit(lang, stripes)

    entries = texts.mapInArrow(count, "lang string, prefix string, next array<string>, times array<long>") \
        .selectExpr("lang", "prefix", "inline(arrays_zip(next, times))")
    return entries.groupBy("lang", "prefix", "next").agg(F.sum("times").alias("f"))


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, first bytes first: mostly small ones leave long runs of zeros, which shuffles compress."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def frequent_codes(texts: DataFrame, least: int, shares: int) -> np.ndarray:
    """A bitmap that marks the code of every pair and triple with ``least`` occurrences or more.

    Codes are dealt over ``shares`` by their upper half.  Mappers sort and count them, and send the gaps
    between them.
    """
    def send(held: list[np.ndarray]) -> pa.RecordBatch:
        codes = np.concatenate(held)
        keys, times = np.unique(((codes >> np.uint64(32)) % np.uint64(shares) << np.uint64(32)) | (codes & np.uint64(0xFFFFFFFF)),
                                return_counts=True)
        share = (keys >> np.uint64(32)).astype(np.int32)
        edges = np.r_[0, np.flatnonzero(np.diff(share)) + 1, len(keys)]
        rows = [(share[s], packed(np.diff(keys[s:e] & np.uint64(0xFFFFFFFF), prepend=np.uint64(0))), packed(times[s:e]))
                for s, e in zip(edges, edges[1:]) if e > s]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                          ["share", "gaps", "times"])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for lang, words, seen in parts_by_language(batch):
                for length, (codes, whole) in codes_of(words, lang.encode()).items():
                    first = max(seen - length + 1, 0)  # earlier ones ended in the part before
                    held.append(codes[first:][whole[first:]])
                    size += len(held[-1])
                if size > CODES_HELD:
                    yield send(held)
                    held, size = [], 0
        if size:
            yield send(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["share"]):
            share = table.column("share").to_numpy()
            edges = np.r_[0, np.flatnonzero(np.diff(share)) + 1, len(share)]
            for s, e in zip(edges, edges[1:]):
                own = table.slice(s, e - s)
                codes = np.concatenate([np.cumsum(unpacked(g.as_py()), dtype=np.uint32) for g in own.column("gaps")])
                times = np.concatenate([unpacked(t.as_py()) for t in own.column("times")]).astype(np.int64)
                order = np.argsort(codes, kind="stable")
                codes, times = codes[order], times[order]
                starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
                at = codes[starts][np.add.reduceat(times, starts) >= least] % BITS
                yield pa.RecordBatch.from_arrays([pa.array((at >> 3).astype(np.int32)), pa.array((1 << (at & 7)).astype(np.int32))],
                                                 ["byte", "bits"])

    marked = texts.mapInArrow(code, "share int, gaps binary, times binary").repartition("share").sortWithinPartitions("share") \
        .mapInArrow(count, "byte int, bits int").groupBy("byte").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(BITS // 8, np.uint8)
    bitmap[marked.column("byte").to_numpy()] = marked.column("bits").to_numpy()
    return bitmap


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to 5 words per language, strongest first.

    Texts are lower-cased in A-Z and split into pieces at ``.,;:!?`` and line ends; words
    are what white space separates.  All counts are per language, a NULL language
    being ``und``, and take every occurrence inside a piece, overlapping ones and
    repeated rows included.  NULL and empty texts have no words.

    A phrase with at least ``least`` occurrences is cut after its first k words.  With
    ``a``, ``l`` and ``r`` the counts of phrase, first part and rest, and ``n`` the number
    of words, a cut scores floor(1000 a n / (l r)); the lowest-scoring cut counts, among equals
    the first.  Phrases that only ever occur inside one longer phrase are left out.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties
    go to the more frequent phrase, then to the first in byte order.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).dropna()

    def stored(name: str, stripes: DataFrame) -> DataFrame:
        path = scratch_path(spark, f"stripes-{name}")
        stripes.filter((F.col("f") >= least) | F.col("next").isNull()).write.parquet(path)
        return spark.read.schema(stripes.schema).parquet(path)

    words = stored("words", stripes_of(texts))
    totals = words.filter(F.col("next").isNull()).select("lang", F.col("f").alias("n"))
    shares = 1 + 2 * (totals.agg(F.sum("n")).first()[0] or 0) // CODES_PER_SHARE
    longer = stored("phrases", stripes_of(texts, frequent_codes(texts, least, shares)))

    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    singles = words.filter(F.col("next").isNotNull())
    counted = singles.unionByName(longer).withColumn("phrase", phrase)
    candidates = counted.filter(F.col("prefix") != "")

    # How often a phrase's best extension by a word, after or before it, occurs.
    longest = candidates.select("lang", F.expr("substring_index(phrase, ' ', size(split(phrase, ' ')) - 1)").alias("phrase"), "f").unionByName(
        candidates.select("lang", F.col("next").alias("phrase"), "f")
    ).groupBy("lang", "phrase").agg(F.max("f").alias("inside"))
    own = candidates.join(longest, ["lang", "phrase"], "left").filter(F.coalesce("inside", F.lit(0)) < F.col("f"))

    parts = F.split("phrase", " ")
    cuts = own.select("lang", "phrase", F.col("f").alias("a"), parts.alias("w"),
                      F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("k")) \
        .select("lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("first"),
                F.expr("array_join(slice(w, k + 1, size(w)), ' ')").alias("rest"))
    scored = cuts.join(counted.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"]) \
        .join(counted.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]) \
        .join(totals, "lang")
    wide = "decimal(19,0)"
    score = F.expr(f"cast(1000 * a as {wide}) * cast(n as {wide}) div (cast(l as {wide}) * cast(r as {wide}))")
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score") \
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
