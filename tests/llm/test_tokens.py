"""Token counts against the vocabulary's own library on whole texts."""

import os
import random

import pytest
import sentencepiece

from clickpath.llm import tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts: control strings, joined emoji, scripts without spaces, many spaces, bytes unknown to the vocabulary.
ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "</s>[INST] <s>", "▁a▁ b", "a\n\n b\t\tc", "é́ é ﬁ", "👩‍👩‍👧 𐍈𐍈",
       "世界世界世界。世界", "\x00\x01", "x" * 500, " " * 300, "ab" * 400 + " " + "ba" * 400, "   x", "12345 67,890.12"]


@pytest.fixture(scope="module")
def whole():
    pieces = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    return lambda text: len(pieces.encode(text))


def test_odd_texts(whole):
    counter = tokens.TokenCounter(MODEL)
    assert [counter.count(t) for t in ODD] == [whole(t) for t in ODD]


@pytest.mark.parametrize("chunk, overlap", [(7, 2), (40, 8), (300, 30)])
def test_chunks_of_huge_texts_add_up(whole, chunk, overlap):
    counter = tokens.TokenCounter(MODEL)
    rng = random.Random(chunk)
    words = ODD[3:] + ["the", "counting", "Straße", "naïve", "international", "e", "=>", "foo_bar", "\n", "  "]
    for _ in range(120):
        text = rng.choice(["", " ", "  "]).join(rng.choices(words, k=rng.randint(1, 25)))
        assert counter.count(text, chunk, overlap) == whole(text), text


def test_no_stable_boundary_widens_to_the_end(whole):
    counter = tokens.TokenCounter(MODEL)
    text = "a" * 5000
    assert not any(counter.stable(text, i) for i in range(1, 100))
    assert counter.count(text, 100, 10) == whole(text)


def test_counts_of_a_table(spark, whole):
    rows = [(i, t, 1, 2) for i, t in enumerate(ODD)] + [(98, None, 1, 2), (None, "a b", 1, 2), (0, "x y", 1, 2), (0, "x y", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, n_bytes int")
    got = tokens.count_tokens(docs, MODEL, limit=5).collect()
    want = [(i, len((t or "").encode()), whole(t or ""), whole(t or "") > 5) for i, t, *_ in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert tokens.count_tokens(docs.limit(0), MODEL).count() == 0
