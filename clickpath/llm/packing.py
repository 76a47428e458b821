"""Packing token sequences by harmonic classes.

Lengths fall into classes by reciprocals of the capacity: class k holds the
lengths that fit k times into a sequence but not k + 1 times.  Each class fills
its sequences with exactly k pieces, so no search for gaps is needed and every
worker packs its own share.

To leave little padding, documents are first cut: full sequences off the front,
then powers of two, down to a short tail.  Such pieces fill their class's
sequences exactly.  Only tails leave gaps, of less than one piece in a sequence
that holds dozens.  A power-of-two class splits its last, incomplete sequence
into power-of-two groups, which need no padding as such lengths are allowed; the
tails left over from all classes share sequences.
"""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm.batches import map_rows

CAPACITY = 2048
#: Shortest power-of-two piece; what is left of a document below it is its tail.
SHORTEST = 64
END_OF_DOCUMENT = 1
#: Pieces that one worker packs in one go, on average.
PIECES_PER_SHARE = 100_000
CACHED_WORDS = 400_000
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Byte-level BPE ids as packed little-endian 32-bit integers.

    ``ranks_path`` is the vocabulary as ranks.  Tokens never cross from one word
    to a following single space, so words are looked up in a cache and only new
    ones are encoded; texts with other white space are encoded whole.
    """

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._bpe = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks,
                                      special_tokens={"<|endoftext|>": len(ranks)})
        self._words: dict[str, bytes | None] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self._bpe.encode(text, allowed_special="all"), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        words = self._words
        if rest and first and not first[-1].isspace():
            parts = [b""]
            for word in rest:
                ids = words.get(word, b"")
                if ids == b"":
                    if len(words) >= CACHED_WORDS:
                        words.clear()
                    plain = word and not word[0].isspace() and not word[-1].isspace()
                    ids = words[word] = self._encode(" " + word) if plain else None
                if ids is None:
                    break
                parts.append(ids)
            else:
                parts[0] = self._encode(first)
                return b"".join(parts)
        return self._encode(text)


_encoders: dict[str, Encoder] = {}


def encoder(ranks_path: str) -> Encoder:
    """The encoder of this process for a vocabulary."""
    if ranks_path not in _encoders:
        _encoders[ranks_path] = Encoder(ranks_path)
    return _encoders[ranks_path]


def cuts(length: int, capacity: int = CAPACITY, shortest: int = SHORTEST) -> list[int]:
    """Piece lengths of a document: full sequences, powers of two, a tail."""
    pieces = [capacity] * (length // capacity)
    rest, part = length % capacity, capacity // 2
    while part >= shortest:
        if rest >= part:
            pieces.append(part)
            rest -= part
        part //= 2
    return pieces + [rest] * (rest > 0)


def token_pieces(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole texts and cut them.

    One row per piece: the id, ``start``, ``length``, ``ids_crc32`` (CRC-32 of the
    ids as little-endian 32-bit integers), ``doc_tokens`` and ``ids``.  Each
    document ends with id 1, so a NULL or empty text is one piece of one id.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def of(ids, texts):
        encode = encoder(path).encode
        for i, text in zip(ids, texts):
            tokens = encode(text or "") + end
            start = 0
            for length in cuts(len(tokens) // 4, capacity):
                piece = tokens[4 * start:4 * (start + length)]
                yield i, start, length, zlib.crc32(piece), len(tokens) // 4, piece
                start += length

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), of,
                    f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def pack(pieces: DataFrame, id_col: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Place pieces into sequences of at most ``capacity`` tokens.

    ``pieces`` has the id, ``start`` and ``length``; lengths lie in 1 to
    ``capacity``.  Adds ``sequence_id`` and ``offset``, the position of the piece
    in its sequence; offsets start at 0 and leave no gaps.  Pieces are dealt over
    shares by a hash and each share is packed on its own, so no class gathers in
    one task.  No pieces give no rows.
    """
    shares = max(1, pieces.count() // PIECES_PER_SHARE)
    fits = F.floor(F.lit(capacity) / F.col("length"))
    spread = F.pmod(F.xxhash64(F.col(id_col), "start", "ids_crc32"), F.lit(shares))
    order = Window.partitionBy("_share", "_fits").orderBy(id_col, "start", "ids_crc32")
    whole = Window.partitionBy("_share", "_fits")
    ranked = pieces.withColumn("_fits", fits).withColumn("_share", spread).select(
        "*", (F.row_number().over(order) - 1).alias("_row"), F.count(F.lit(1)).over(whole).alias("_all"))
    # Of the last, incomplete sequence with r pieces, the groups are the binary
    # digits of r: a piece belongs to the highest digit not yet filled.
    full = F.floor(F.col("_all") / F.col("_fits"))
    rest = F.col("_all") % F.col("_fits")
    at = F.col("_row") - full * F.col("_fits")
    group = F.lit(0)
    for digit in range(capacity.bit_length() - 1, -1, -1):
        above = F.shiftleft(F.shiftright(rest, digit + 1), digit + 1)  # pieces in larger groups
        inside = (F.shiftright(rest, digit) % 2 == 1) & (at >= above) & (at < above + (1 << digit))
        group = F.when(inside, F.lit(digit)).otherwise(group)
    exact = F.col("_fits") * F.col("length") == capacity
    ranked = ranked.withColumn("_loose", (at >= 0) & ~exact).withColumn("_class", F.when(F.col("_loose"), 0).otherwise(fits))
    # Tails left over follow each other.  A new sequence starts often enough that
    # the one before has room for the tail that crosses into it.
    stream = Window.partitionBy("_share", "_class").orderBy("_fits", "_row").rowsBetween(Window.unboundedPreceding, -1)
    longest = F.max(F.when(F.col("_loose"), F.col("length"))).over(Window.partitionBy("_share", "_class"))
    strides = F.floor(F.coalesce(F.sum("length").over(stream), F.lit(0)) / (capacity - longest + 1))
    sequence = F.when(F.col("_loose"), strides).when(at < 0, F.floor(F.col("_row") / F.col("_fits"))).otherwise(full + group)
    # Share, class (0 for left-over tails) and running number side by side in one long.
    number = (F.col("_share") * (capacity + 1) + F.col("_class")) * F.lit(1 << 24) + sequence
    placed = ranked.withColumn("sequence_id", number.cast("long"))
    before = Window.partitionBy("_share", "_class", "sequence_id").orderBy("_fits", "_row").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")).drop(
        "_fits", "_share", "_row", "_all", "_loose", "_class")


def pack_documents(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack documents: one row per piece with its place.

    The tokens themselves are stored under the shared checkpoint folder first, as
    the number of pieces must be known before they are dealt out.
    """
    from clickpath.session import scratch_path

    path = scratch_path(docs.sparkSession, "token-pieces")
    pieces = token_pieces(docs, ranks_path, id_col, text_col, capacity).drop("ids")
    pieces.write.parquet(path)
    return pack(docs.sparkSession.read.schema(pieces.schema).parquet(path), id_col, capacity)
