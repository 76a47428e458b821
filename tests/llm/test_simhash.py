"""SimHash groups against brute force over all pairs.  All texts are made up."""

import random

import pytest
import xxhash

from clickpath.llm import simhash
from tests.test_components import union_find


def plain_fingerprint(text, k=3):
    words, word = [], ""
    for ch in text or "":
        if ch in " \t\n\x0b\x0c\r":
            words, word = words + [word] * bool(word), ""
        else:
            word += ch.lower() if "A" <= ch <= "Z" else ch
    words += [word] * bool(word)
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def corpus():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    docs = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 40, 300]))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = word()
            docs.append(" ".join(copy))
    docs += ["", None, "   ", "One", "one two", "ONE  two", "É É é", "tail\x1fword x y z", "w " * 50_000]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("block", [4096, 2])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    docs = corpus()
    marks = [plain_fingerprint(t) if len(t or "") < 50_000 else simhash.fingerprint(t) for t in docs]
    pairs = [(i, j) for i in range(len(docs)) for j in range(i, len(docs)) if (marks[i] ^ marks[j]).bit_count() <= 3]
    want = union_find(pairs)
    monkeypatch.setattr(simhash.links, "__defaults__", (simhash.MAX_BITS, block))
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{m:016x}", want[i]) for i, m in enumerate(marks)}


def test_one_document_of_each_group_stays(spark):
    same = "a long enough made up text " * 5
    rows = [(5, same, 1), (3, same, 2), (9, "quite another one about boats", 3), (None, same, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.bits for r in kept.collect()} == {2, 3, 4}
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
