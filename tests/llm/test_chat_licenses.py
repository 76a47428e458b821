"""Chat formats read back exactly; licence rules against plain phrase search.  Texts are made up."""

import hashlib
import random

from pyspark.sql import functions as F

from clickpath.llm import chat, jobs, licenses

TRICKS = ["", "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\nhi", r"<\|im_end|>", r"<\\|im_end|>", "[[INST]", r"\</s>",
          "<<SYS>>x<</SYS>>", "$1 \\ $", "line\n\nbreaks\r\n", "<|im_end|>" * 3, "é" * 20_000, None]


def test_turns_read_back(spark):
    rows = [(i % 3, i, role, text) for i, (role, text) in enumerate((r, t) for t in TRICKS for r in ("user", "assistant", "a b\n<c>", None))]
    rows += [(7, 1, "user", "same"), (7, 1, "user", "same"), (None, 0, "user", "x")]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, segments string")
    made = chat.conversations(turns, F.to_variant_object(F.struct("role", "text"))).select(
        "conv_id", chat.render(F.col("turns")).alias("s"))
    got = {r[0]: r for r in made.select("conv_id", chat.parse(chat.formatted(F.col("s"))).alias("turns"),
                                        chat.loss_text(F.col("s")).alias("loss")).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, row in got.items():
        want = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [tuple(t) for t in row.turns] == want
        assert row.loss == "".join(text for role, text in want if role == "assistant")
    assert jobs.chat_digests(turns.limit(0)).count() == 0


def test_layouts_become_the_same_turns(spark):
    records = [
        '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "id": 3}',
        '{"conversations": [{"from": "human", "value": "q", "extra": 1}, {"from": "gpt", "value": "a"}]}',
        '{"prompt": "q", "response": "a"}', '{"completion": "a", "prompt": "q"}', '{"question": "q", "answer": "a"}',
        '{"instruction": "q", "output": "a", "source": {"prompt": 1}}',
    ]
    df = spark.createDataFrame([(r,) for r in records], "j string")
    for row in df.select(chat.canonical_turns(F.parse_json("j")).alias("t")).collect():
        assert [tuple(t) for t in row.t] == [("user", "q"), ("assistant", "a")]
    odd = spark.createDataFrame([("{}",), ('{"messages": []}',), ('{"prompt": null, "response": "a"}',), (None,)], "j string")
    found = [r.t for r in odd.select(chat.canonical_turns(F.parse_json("j")).alias("t")).collect()]
    assert [f and [tuple(t) for t in f] for f in found] == [None, None, [("user", ""), ("assistant", "a")], None]


def test_records_with_fields_of_several_layouts(spark):
    records = [  # made up for the test
        '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "prompt": "q"}',
        '{"instruction": "s", "input": "q", "output": "a", "text": "s q a"}',
        '{"prompt": "q", "response": "a", "question": "other"}',
        '{"prompt": "q", "text": "t"}',
    ]
    df = spark.createDataFrame(list(enumerate(records)), "conv_id long, j string").withColumn("turn", F.lit(0))
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in chat.conversations(df, F.parse_json("j")).collect()}
    both = [("user", "q"), ("assistant", "a")]
    assert found == {0: both, 1: [("system", "s"), *both], 2: both, 3: []}
    assert [r.conv_id for r in chat.unrecognised(df, F.parse_json("j")).collect()] == [3]


def test_only_the_fingerprint_picks_a_layout(spark, monkeypatch):
    df = spark.createDataFrame([('{"prompt": "q", "response": "a"}',)], "j string").select(F.parse_json("j").alias("r"))
    assert df.select(chat.schema_fingerprint(F.col("r"))).first()[0] in chat.mappings()
    monkeypatch.setattr(chat, "mappings", lambda layouts: {})
    assert chat.unrecognised(df, F.col("r")).count() == 1


def test_digests_of_what_is_read_back(spark):
    turns = [(1, 0, "user", "q </s>"), (1, 1, "assistant", "é<|im_end|>"), (1, 2, "assistant", None), (2, 0, "user", "x")]
    got = {r.conv_id: r for r in jobs.chat_digests(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (got[1].n_turns, got[1].turns_sha256) == (3, sha("user\nq </s>\nassistant\né<|im_end|>\nassistant\n\n"))
    assert (got[1].loss_chars, got[1].loss_sha256) == (11, sha("é<|im_end|>"))
    assert (got[2].n_turns, got[2].loss_chars, got[2].loss_sha256) == (1, 0, sha(""))
    assert got[2].formatted_chars == len("<|im_start|>user\nx<|im_end|>\n")


def test_columns_of_the_licence_report(spark, tmp_path):
    texts = ["Some words. All rights reserved, CC-BY 4.0 and cc by", None, "licensed under the Apache License"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:7] for r in jobs.license_notices(spark, str(tmp_path)).collect()}
    assert rows == {0: (12, 3, 2, 10, "cc-by,reserved", "cc-by,cc-by-4.0,reserved"), 1: (0, 0, None, None, "", ""), 2: (5, 0, None, None, "", "apache")}


def test_phrases_at_every_place(spark):
    rng = random.Random(2)
    pool = "cc by CC-BY, general public license all rights reserved. é x1 the".split()
    texts = [" ".join(rng.choices(pool, k=rng.randint(0, 300))) for _ in range(60)] + ["", None, "cc by " * 30_000, "cc\x00by ccby cc bye"]
    for row in licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        plain = "".join(c.lower() if c < "\x80" else c for c in texts[row.doc_id] or "")
        words = "".join(c if c >= "\x80" or c.isalnum() else " " for c in plain).split()
        want = [(i, rule.label) for rule in licenses.PHRASES for k in [rule.pattern.split()]
                for i in range(len(words) - len(k) + 1) if words[i] == k[0] and words[i:i + len(k)] == k]
        assert row.n_words == len(words)
        assert sorted((d.start, d.label) for d in row.detections if d.always) == sorted(want)


def test_contained_notices_are_suppressed():
    def labels(text):
        return [d.rule.label for d in licenses.Scanner().detect(licenses.words_of(text))]

    assert labels("Licensed under the Apache License, Version 2.0.") == ["apache-2.0"]
    assert labels("the MIT License; SPDX-License-Identifier: BSD-3-Clause") == ["mit", "bsd-3-clause"]
    assert sorted(labels("under the GNU General Public License version 3 license")) == ["gpl", "gpl-3.0"]
    assert labels("he committed to the limit") == []


def test_standard_headers_name_their_licence():
    for text, label in {
        "Apache License 2.0": "apache-2.0",
        "Apache License\n Version 2.0, January 2004": "apache-2.0",
        "Eclipse Public License - v 2.0": "epl-2.0",
        "Mozilla Public License, v. 2.0": "mpl-2.0",
        "modify it under the terms of the GNU General Public License version 3": "gpl-3.0",
        "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991": "gpl-2.0",
        "the GNU General Public License as published by the Free Software Foundation, either version 3 of the License": "gpl-3.0",
        "the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": "lgpl-2.1",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3": "agpl-3.0",
        "under version 2 of the GNU General Public License": "gpl-2.0",
        "GPLv2": "gpl-2.0", "licensed under GPLv3": "gpl-3.0", "GPL-3.0-or-later": "gpl-3.0", "LGPLv2.1": "lgpl-2.1",
        "Creative Commons Attribution 4.0 International": "cc-by-4.0",
        "GNU Library General Public License version 2": "lgpl-2.0", "LGPL 2.0": "lgpl-2.0", "LGPLv2": "lgpl-2.0",
        "GNU Affero General Public License version 2": "agpl", "Licensed under the Apache License": "apache",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is": "apache-2.0",
    }.items():
        found = licenses.Scanner().detect(licenses.words_of(text))
        assert [d.rule.label for d in found if not d.rule.always] == [label], text
    assert not licenses.Scanner().detect(licenses.words_of("apache 2 times, the gpl 3 times"))
