"""Language, toxicity and quality classifiers: held-out accuracy and odd rows."""

import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from drivescope.llm import language_id, quality, queries, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, toxic string, quality string"
ENGLISH = "and the of that with this from the are was for the ofand in it is by on with the thing "
#: Made up for the test: texts without words, letters or values.
ODD = [(-1, None), (-2, ""), (-3, " \n\t"), (-4, "12 - 34 !"), (-5, "é"), (None, ENGLISH), (-6, ENGLISH * 6000), (-6, ENGLISH * 6000)]


@pytest.fixture(scope="module")
def docs(spark, sf001):
    found = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    odd = spark.createDataFrame([(i, t, None, None, None) for i, t in ODD], found.schema)
    return found.union(odd).withColumns({c: F.lit("x") for c in ("score", "toxic", "quality")})


def test_language_of_texts_not_learned_from(docs):
    held = F.coalesce(F.col("doc_id") % 3 == 1, F.lit(False))
    found = language_id.identify(docs, ~held)
    assert found.count() == docs.count()
    assert found.where("not score between 0 and 1 or lang_pred is null").isEmpty()
    right = found.where(held).join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r.lang_pred for r in found.where("doc_id < 0 or doc_id is null").collect()}
    assert {i for i, lang in odd.items() if lang == "und"} == {-1, -2, -3, -4}
    assert odd[None] == odd[-6] == "en"


def test_nothing_to_learn_from(spark, docs):
    found = language_id.identify(docs, F.lit(False))
    assert found.where("lang_pred <> 'und'").isEmpty()
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    scored = toxicity.score_toxicity(docs, none, F.lit(True))
    assert scored.count() == docs.count() and scored.where("predicted = 1 or score is null").isEmpty()
    assert quality.good_documents(docs, none).count() == docs.count()
    empty = docs.limit(0)
    assert language_id.identify(empty, F.lit(True)).count() == 0
    assert toxicity.score_toxicity(empty, none, F.lit(True)).count() == 0
    assert quality.score_quality(empty, none).count() == 0


def test_toxic_texts_not_learned_from(spark, sf001, docs):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = toxicity.score_toxicity(docs, labels, F.col("doc_id") % 4 != 2)
    assert found.count() == docs.count() and found.where("not score between 0 and 1 or score is null").isEmpty()
    held = found.where("doc_id % 4 = 2").join(labels, "doc_id").join(docs.where("lang = 'en'").select("doc_id"), "doc_id")
    rates = {r.toxic: r.p for r in held.groupBy("toxic").agg(F.avg("predicted").alias("p")).collect()}
    assert rates[1] > 0.8 and rates[0] < 0.15


def test_pairs_of_terms_that_weigh_more_than_their_parts():
    """Made-up hashes: 1 or 2 alone is harmless, both together are not."""
    rng = np.random.default_rng(2)
    docs = [np.unique(np.r_[np.flatnonzero(rng.random(2) < 0.5) + 1, rng.integers(10, 500, 5)]) for _ in range(3000)]
    label = np.array([float({1, 2} <= set(d.tolist())) for d in docs])
    machine = toxicity.fit(docs, label, steps=1500)
    one, two, both = (machine.score(np.array(x)) for x in ([1], [2], [1, 2]))
    assert both > 0.9 and max(one, two) < 0.3
    linear = machine.bias + machine.weight[np.isin(machine.known, [1, 2])].sum()
    assert np.log(both / (1 - both)) > linear


def test_a_mention_that_tells_nothing_by_itself():
    """Made-up hashes: insult 1 is toxic beside mention 2 only, which is as often toxic as any term."""
    rng = np.random.default_rng(5)
    docs, label = [], []
    for _ in range(6000):
        insult, mention, other = (rng.random(3) < (0.08, 0.3, 0.087)).tolist()
        found = [1] * insult + [2] * mention + [3] * (other and not insult and not mention)
        docs.append(np.unique([*found, *rng.integers(10, 800, 20)]))
        label.append(float((insult and mention) or 3 in found))
    machine = toxicity.fit(docs, np.array(label))
    insult, mention, both = (machine.score(np.array(x)) for x in ([1], [2], [1, 2]))
    assert both > 0.9 and max(insult, mention) < 0.1


def test_quality_of_documents_not_learned_from(spark, sf001, docs):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").alias("labels")
    found = quality.score_quality(docs, labels.where("doc_id % 4 <> 2"))
    assert found.count() == docs.count() and found.where("not score between 0 and 1 or kept is null").isEmpty()
    held = found.where("doc_id % 4 = 2").join(labels, "doc_id")
    rates = {r.quality: r.p for r in held.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("p")).collect()}
    assert rates[1] > 0.98 and rates[0] < 0.2
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_views_teach_each_other():
    """Few labels: the view that sees the class clearly makes up for the one that hardly does."""
    rng = np.random.default_rng(3)
    y = (rng.random(4000) < 0.5).astype(float)
    clear, faint = y[:, None] * 6 + rng.normal(size=(4000, 2)), rng.normal(size=(4000, 100))
    faint[:, 0] += y
    label = np.where(np.arange(4000) < 200, y, np.nan)
    accuracy = [((quality.co_train(clear, faint, label, rounds=k).metadata.logit(faint) > 0) == (y > 0)).mean() for k in (0, 4)]
    assert accuracy[1] > accuracy[0]
    accuracy = [((quality.co_train(faint, clear, label, rounds=k).text.logit(faint) > 0) == (y > 0)).mean() for k in (0, 4)]
    assert accuracy[1] > accuracy[0]


def test_folds(spark):
    rows = spark.createDataFrame([(0,), (7,), (None,)], "doc_id long").select(queries._fold(3)).collect()
    assert [r[0] for r in rows] == [crc32(b"0") % 3, crc32(b"7") % 3, 0]


def test_languages_written_without_spaces(spark):
    """Made-up sentences from a few phrases of each language, also where no whole sentence repeats."""
    phrases = {
        "zh": "我们今天 去学校 学习中文 他喜欢 喝茶 和看书 这个城市 非常漂亮 天气很好 中国的 朋友们 都来了 因为工作 没有时间 现在可以 开始了".split(),
        "ja": "私たちは 今日学校へ 行きます 日本語を 勉強します 彼はお茶を 飲むのが 好きです この町は とても美しい 天気が良い 友達が みんな来ました 仕事なので 時間がありません".split(),
        "th": "วันนี้เรา ไปโรงเรียน เรียนภาษาไทย เขาชอบ ดื่มชา และอ่านหนังสือ เมืองนี้ สวยมาก อากาศดี เพื่อนๆ มาแล้ว".split(),
        "en": [w + " " for w in "today we go to school and learn the language he likes tea with his friends because it is good".split()],
    }
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices(phrases[lang], k=12)) + "。", lang) for i, lang in enumerate(sorted(phrases) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(docs, F.col("doc_id") % 3 != 1).join(docs, "doc_id").where("doc_id % 3 = 1")
    assert found.where("lang <> lang_pred").count() == 0


def test_surest_rows_of_a_table(spark):
    """Found over partitions as in memory; the texts are made up, and copies of one count once."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["word", "Word", "1234", "$$", "a,"], k=rng.randrange(1, 30))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "s", "en", len(t)) for i, t in enumerate(texts + texts[:1] * 50)], "doc_id long, text string, source string, lang string, n_chars long")
    looks = np.array([np.r_[quality.text_view(t), quality.metadata_view("s", "en", len(t))] for t in sorted(set(texts))])
    judge = lambda x: quality.Logistic(x.mean(axis=0), x.std(axis=0) + 1, np.linspace(-2, 2, x.shape[1] + 1))
    trust = quality.Logistic(np.zeros(1), np.ones(1), np.array([0.0, 1.0]))
    judges = [(judge(looks[:, : quality.LOOKS]), trust), (judge(looks[:, quality.LOOKS :]), trust)]
    rows = quality.looks_of(docs).repartition(5).select("look", "source", "lang", "n_chars").distinct()
    for found, expected in zip(quality._search(rows)(judges, 0.6, 20), quality.surest(looks, quality.LOOKS, judges, 0.6, 20)):
        assert np.allclose(found[1], expected[1]) and np.allclose(found[3], expected[3])
        assert found[0].shape == expected[0].shape and found[2].shape == expected[2].shape
    assert len(expected[1]) + len(expected[3])
