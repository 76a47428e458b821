"""Counting the tokens of whole texts with a sentencepiece vocabulary.

Merges only join neighbours into pieces of the vocabulary.  Where no piece holds two
neighbouring characters side by side, no merge ever crosses between them, and the
tokens on each side don't depend on the other side.  The place between them is a
*stable boundary*.  A space after a word is one, so ordinary texts are counted word
by word, each new word being encoded once per worker.

Huge documents are encoded in overlapping chunks, with the offset of every token.
Two chunks are spliced at a stable boundary at which both begin a token.  If their
overlap has none, it is widened, in the end up to the whole rest of the document.
So counts are exact, while memory follows the chunk.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from functools import cache

import sentencepiece
from pyspark.sql import DataFrame

from clickpath.llm.batches import map_rows

#: Characters of a chunk, and of the part that it shares with the next.
CHUNK = 1 << 16
OVERLAP = 256
CACHED_WORDS = 500_000
#: Stands for a space inside vocabulary pieces.
SPACE = "▁"


class TokenCounter:
    """Token counts under one vocabulary; begin, end and other control tokens aren't counted."""

    def __init__(self, model_path: str):
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self._words = _Words(self._pieces)
        self._joined: set[tuple[str, str]] | None = None

    def stable(self, text: str, at: int) -> bool:
        """Whether no piece of the vocabulary reaches across position ``at``."""
        if self._joined is None:
            every = (self._pieces.id_to_piece(i) for i in range(self._pieces.vocab_size()))
            self._joined = {pair for piece in every for pair in zip(piece, piece[1:])}
        before, after = text[at - 1:at + 1].replace(" ", SPACE)
        return (before, after) not in self._joined

    def _starts(self, text: str, start: int, end: int) -> list[int]:
        """Where the tokens of ``text[start:end]`` begin in ``text``."""
        offsets = self._pieces.encode(text[start:end], return_type="offset_mapping")["offsets"]
        return [start + begin for begin, _ in offsets]

    def count(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        if len(text) > chunk + overlap:
            return self._count_chunks(text, chunk, overlap)
        if "  " in text or text[:1] == " " or text[-1:] == " ":  # pieces may hold several spaces
            return len(self._pieces.encode(text))
        return sum(map(self._words.__getitem__, text.split(" "))) if text else 0

    def _count_chunks(self, text: str, chunk: int, overlap: int) -> int:
        total, start, counted, shared = 0, 0, 0, overlap
        left = self._starts(text, start, start + chunk + shared)
        while start + chunk + shared < len(text):
            end = start + chunk
            right = self._starts(text, end, end + chunk + shared)
            both = set(right[:bisect_left(right, end + shared)]).intersection(left[bisect_right(left, end):])
            splice = next((at for at in sorted(both) if at > end and self.stable(text, at)), None)
            if splice is None:
                shared *= 2
                left = self._starts(text, start, end + shared)
                continue
            total += bisect_left(left, splice) - bisect_left(left, counted)
            start, counted, left = end, splice, right
            if shared > overlap:
                shared = overlap
                left = self._starts(text, start, start + chunk + shared)
        return total + len(left) - bisect_left(left, counted)


class _Words(dict):
    """Tokens of a word that a space, or the start of the text, precedes."""

    def __init__(self, pieces: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self._pieces = pieces

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = self[word] = len(self._pieces.encode(word))
        return count


@cache
def counter(model_path: str) -> TokenCounter:
    """The counter of this process for a vocabulary."""
    return TokenCounter(model_path)


def count_tokens(docs: DataFrame, model_path: str | None = None, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every text.

    One row per row of ``docs``, repeated rows and NULL ids included; other columns are
    left out.  A NULL text counts as empty and has no tokens.  Strings that look like
    control tokens are ordinary text.  ``model_path`` is ``piece_bpe_32k.model`` in the
    folder ``TOKENIZER_DIR`` unless given.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def measure(ids, texts):
        count = counter(path).count
        for i, text in zip(ids, texts):
            text = text or ""
            tokens = count(text, chunk, overlap)
            yield i, len(text.encode()), tokens, tokens > limit

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), measure,
                    f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
