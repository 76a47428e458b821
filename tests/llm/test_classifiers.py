"""Language and quality models on small made-up texts, with held-out accuracy."""

import random

import numpy as np

from clickpath.llm import language, quality

WORDS = {
    "en": "the of and to in is that for with as are this from have not which were their been water".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine wasser".split(),
    "fr": "le de un et être à il que ne pas dans ce pour qui sur se avec des eau nous".split(),
    "es": "el de que y a en un ser se no haber por con su para como estar tener le agua".split(),
}


def sentences(lang, n, seed):
    rng = random.Random(f"{lang}{seed}")
    return [" ".join(rng.choices(WORDS[lang], k=rng.randint(6, 40))) for _ in range(n)]


def test_language_on_unseen_texts(spark):
    rows = [(lang, t) for lang in WORDS for t in sentences(lang, 40, "seen")]
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string")
    model = language.learn(docs)
    asked = [(lang, t) for lang in WORDS for t in sentences(lang, 25, "new")] + [
        ("und", None), ("und", ""), ("und", "123 !! ²"), ("en", "THE WATER OF THE " * 20_000)]
    out = language.identify(spark.createDataFrame(
        [(i, t, lang, 0.5) for i, (lang, t) in enumerate(asked)], "doc_id long, text string, lang string, score double"), model).collect()
    assert len(out) == len(asked) and all(0 <= r.score <= 1 for r in out)
    right = [r.lang_pred == asked[r.doc_id][0] for r in out]
    assert np.mean(right[:100]) >= 0.97 and all(right[100:])


def test_language_learned_from_little(spark):
    schema = "doc_id long, text string, lang string"
    none = language.learn(spark.createDataFrame([(1, "text", None), (2, None, "en")], schema))
    assert none.predict("some text") == ("und", 0.0)
    one = language.learn(spark.createDataFrame([(1, "text", "en")], schema))
    assert one.predict("some text")[0] == "en" and one.predict("--")[0] == "und"


def test_letterless_texts_teach_nothing(spark):
    schema = "doc_id long, text string, lang string"
    rows = [(i, t, lang) for i, (lang, t) in enumerate((lang, t) for lang in ("fr", "es") for t in sentences(lang, 5, "few"))]
    digits = [(100 + i, "12 34 !", lang) for i, lang in enumerate(["en", "de", "xx"])]
    model = language.learn(spark.createDataFrame(rows + digits, schema))
    found = [model.predict(t) for _, t, _ in rows + digits] + [model.predict("the water")]
    assert {lang for lang, _ in found} == {"fr", "es", "und"} and all(0 <= score <= 1 for _, score in found)
    assert language.learn(spark.createDataFrame(digits, schema)).predict("some text") == ("und", 0.0)


def test_quality_on_unseen_texts(spark):
    rng = random.Random(1)

    def bad(text):
        return rng.choice([lambda: text.upper().replace(" ", "!! "), lambda: " ".join([text.split()[0]] * 60),
                           lambda: text.replace(" ", "$$$ ")])()

    def rows(seed):
        good = [t + ".\n" + t.title() for lang in WORDS for t in sentences(lang, 40, seed)]
        return [(t, 1) for t in good] + [(bad(t), 0) for t in good[::3]]

    model = quality.learn(spark.createDataFrame(rows("seen") + [("ignored", None), (None, 1)], "text string, quality int"))
    asked = rows("new") + [(None, -1), ("", -1)]
    out = quality.score(spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(asked)], "doc_id long, text string, y int"),
                        model, keep=("doc_id", "y")).collect()
    assert np.mean([r.predicted == r.y for r in out if r.y >= 0]) >= 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in out)
    assert len({r.score for r in out if r.y < 0}) == 1


def test_quality_moments_match_numpy(spark):
    texts = [t for lang in WORDS for t in sentences(lang, 10, "moments")]
    labels = [i % 2 for i in range(len(texts))]
    x, y = np.array([quality.statistics(t) for t in texts]), np.array(labels)
    model = quality.learn(spark.createDataFrame(list(zip(texts, labels)), "text string, quality int"))
    assert np.allclose(model.means, [x[y == 0].mean(0), x[y == 1].mean(0)])


def test_quality_scores_match_plain_densities(spark):
    """Scores against Gaussian densities computed with plain inverses and determinants."""
    texts = [t if i % 3 else t.upper() + "!" * i for i, t in enumerate(t for lang in WORDS for t in sentences(lang, 15, "density"))]
    labels = [int(i % 3 > 0) for i in range(len(texts))]
    x, y = np.array([quality.statistics(t) for t in texts]), np.array(labels)
    model = quality.learn(spark.createDataFrame(list(zip(texts, labels)), "text string, quality int"))
    groups = [x[y == c] for c in (0, 1)]
    shared = np.diag(sum(len(g) * g.var(axis=0) for g in groups) / len(x) + 1e-4)
    logs = []
    for g in groups:
        weight = quality.SHRINKAGE + (1 - quality.SHRINKAGE) * x.shape[1] / (x.shape[1] + len(g))
        spread = (1 - weight) * np.cov(g.T, bias=True) + weight * shared
        apart = x - g.mean(axis=0)
        logs.append(-0.5 * (np.einsum("ij,jk,ik->i", apart, np.linalg.inv(spread), apart) + np.log(np.linalg.det(spread))))
    odds = (logs[1] - logs[0]) / quality.TEMPERATURE + np.log((len(groups[1]) + 1) / (len(groups[0]) + 1))
    assert np.allclose(model.score(x), 1 / (1 + np.exp(-odds)), atol=1e-6)


def test_quality_learned_from_one_class_or_none(spark):
    for rows in ([], [("some text", 1), ("more text", 1)]):
        model = quality.learn(spark.createDataFrame(rows, "text string, quality int"))
        assert 0.49 <= model.score(np.array([quality.statistics("any text")]))[0] <= 1


def test_kept_texts_stay_out_of_python(spark):
    """Scoring sends a text to Python once, even where results are filtered, and doesn't bring it back."""
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = quality.learn(spark.createDataFrame([("some text", 1), ("$$$", 0)], "text string, quality int"))
    languages = language.learn(spark.createDataFrame([(1, "text", "en")], "doc_id long, text string, lang string"))
    for judged in (quality.score(docs, model, keep=("doc_id", "text")).filter("predicted = 1 OR score < 2"),
                   language.identify(docs, languages, keep=("doc_id", "text")).filter("score >= 0")):
        plan = judged._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1 and "MapInArrow" not in plan
        assert {tuple(r)[:2] for r in judged.collect()} == {(1, "some text"), (2, None)}
        assert judged.limit(0).collect() == []
