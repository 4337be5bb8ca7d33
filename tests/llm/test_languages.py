"""Language prediction on made-up languages: accuracy on rows that weren't learned from, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpulse.llm.languages import fit_languages, n_grams, predict_language
from gridpulse.llm.text_arrays import Texts

SYLLABLES = {"aa": "ka lo mi ta ru ne", "bb": "schu ber ung ä ei lich", "cc": "日 本 語 の は に", "dd": "ka lo mi ção ão lh"}


def made_up(language, count, seed):
    random = np.random.default_rng(seed)
    parts = SYLLABLES[language].split()
    return [" ".join("".join(random.choice(parts, 3)) for _ in range(random.integers(4, 90))) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, t, lang) for k, lang in enumerate(SYLLABLES) for i, t in enumerate(made_up(lang, 150 if k else 600, k), 1000 * k)]
    rows += [(9000, None, "aa"), (9001, "", "bb"), (9002, "kalomi", None), (9003, "123", "aa")]
    return fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_texts_that_were_not_learned_from(spark, model):
    rows = [(t, lang) for lang in SYLLABLES for t in made_up(lang, 100, 99)]
    got = spark.createDataFrame(rows, "text string, lang string").withColumn("found", predict_language(F.col("text"), model)).collect()
    right = np.array([r.found.lang == r.lang for r in got])
    assert right.mean() >= 0.98 and all(0 <= r.found.score <= 1 for r in got)
    # Calibrated: the scores are near the share of right answers.
    assert abs(np.mean([r.found.score for r in got]) - right.mean()) < 0.05


def test_odd_texts(spark, model):
    texts = [None, "", " \n", "12 + 3!", "😀", "k", "語", "KALOMI ÄSCHUBER", "schuber " * 200_000]
    got = spark.createDataFrame([(t, 1) for t in texts], "text string, score int").select("score", predict_language(F.col("text"), model).alias("found")).collect()
    assert [r.found.lang for r in got[:5]] == ["und"] * 5 and {r.found.score for r in got[:5]} == {0.0}
    assert got[6].found.lang == "cc" and got[8].found.lang == "bb" and all(r.found.lang in SYLLABLES for r in got[5:])


def test_without_labels(spark):
    none = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    for rows in (none, none.limit(0)):
        assert none.select(predict_language(F.col("text"), fit_languages(rows)).lang).first()[0] == "und"


def test_n_grams_do_not_depend_on_other_texts():
    texts = ["", " a, B!", "  ", "9é9", "", "ab "]
    bytes_ = [t.encode() for t in texts]
    together = n_grams(Texts(np.frombuffer(b"".join(bytes_), np.uint8), np.cumsum([0, *map(len, bytes_)])))
    for i, b in enumerate(bytes_):
        alone = n_grams(Texts(np.frombuffer(b, np.uint8), np.array([0, len(b)])))[0]
        assert together[0][together[1] == i].tolist() == alone.tolist()
    assert len(n_grams(Texts(np.frombuffer("aé b".encode(), np.uint8), np.array([0, 5])))[0]) == 4 + 3 + 2 + 1
