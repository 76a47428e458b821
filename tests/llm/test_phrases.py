"""Collocations of made-up texts against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickpath.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def expected(rows, least, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        f = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            f.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        n, found = totals[lang], []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i:i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if f[p[i:i + k]] <= a}
        for p, a in candidates.items():
            if p not in hidden:
                score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, rank, p.decode(), -a, left, right, n, -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)}
    return out


def made_rows():
    rng = random.Random(2)
    words = ["New", "york", "a", "é", "ß x", "the", "\x01", "𐍈", "b", "x" * 50]
    rows = [(rng.choice([" ", "  ", "\t"]).join(rng.choices(words, k=rng.randint(0, 40))) + rng.choice([".", "\r\n", ""]), rng.choice(["en", "de", None]))
            for _ in range(200)]
    rows += [("The quick, brown fox. jumps OVER the lazy dog!", "en")] * 30 + [("a a a a a a a", "en")] * 7
    return rows + [(None, "en"), ("", None), ("  ", "xx"), (". , ;", "de"), ("once only", "fr")]


def test_matches_plain_counting(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, lang, 1, "p") for i, (t, lang) in enumerate(rows)], SCHEMA)
    got = phrases.collocations(docs, least=7, top=40).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == expected(rows, 7, 40)


@pytest.mark.parametrize("part", [1, 30, 200])
def test_text_in_parts_gives_the_same_stripes(monkeypatch, part):
    data = "\n".join(t or "" for t, _ in made_rows()).encode().translate(phrases.PLAIN)
    everything = np.full(8, 255, np.uint8)

    def stripes():
        found = defaultdict(Counter)
        for words, seen in phrases.words_of(data):
            phrases._count_words(found, words, seen)
            phrases._count_phrases(found, words, seen, b"en", everything)
        return found

    whole = stripes()
    monkeypatch.setattr(phrases, "BYTES_AT_ONCE", part)
    assert stripes() == whole


def test_crowded_bitmap_changes_nothing(spark, monkeypatch):
    """With few bits, rare phrases look frequent to the mappers."""
    monkeypatch.setattr(phrases, "BITS", 64)
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, lang, 1, "p") for i, (t, lang) in enumerate(rows)], SCHEMA)
    assert {tuple(r) for r in phrases.collocations(docs, least=20).collect()} == expected(rows, 20, 2000)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
