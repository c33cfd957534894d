import numpy as np
from pyspark.sql import functions as F

from labelwork.llm import language_id

# Sentences made up for the tests.
SAMPLES = {
    "en": "the house on the hill was cold when they opened the old wooden door and looked inside",
    "es": "la casa en la colina estaba fría cuando abrieron la vieja puerta de madera y miraron dentro",
    "ru": "дом на холме был холодным когда они открыли старую деревянную дверь и заглянули внутрь",
}


def brute_force_path(scores, penalty):
    best = [(s, [j]) for j, s in enumerate(scores[0])]
    for row in scores[1:]:
        best = [max(((v - penalty * (p[-1] != j) + row[j], p + [j]) for v, p in best), key=lambda x: x[0])
                for j in range(len(row))]
    return max(best, key=lambda x: x[0])


def test_best_paths_match_a_search_text_by_text():
    rng = np.random.default_rng(3)
    border = np.r_[0, np.cumsum([0, 5, 1, 9, 0, 4])]
    scores = rng.normal(size=(border[-1], 3))
    path = language_id.best_paths(scores, border, 0.7)
    for a, b in zip(border, border[1:]):
        if a < b:
            found = scores[np.arange(a, b), path[a:b]].sum() - 0.7 * np.count_nonzero(np.diff(path[a:b]))
            assert np.isclose(found, brute_force_path(scores[a:b], 0.7)[0])


def test_labels_spans_and_odd_texts(spark):
    rows = [(i, text, lang) for i, (lang, text) in enumerate(list(SAMPLES.items()) * 5)]
    model = language_id.learn_languages(spark.createDataFrame(
        [*rows, (98, None, "en"), (99, "no label", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["en", "es", "ru"]
    mixed = f"{SAMPLES['en']}. {SAMPLES['es']}"
    texts = [SAMPLES["ru"], mixed, None, "", "12 + 3 = 15 !?", "中文", SAMPLES["en"].upper()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    out = [r.l for r in docs.select("doc_id", language_id.label_languages(F.col("text"), model).alias("l"))
           .orderBy("doc_id").collect()]
    assert [r.lang for r in out][:5] == ["ru", out[1].lang, "und", "und", "und"]
    assert out[6].lang == "en" and out[5].lang in model.languages
    assert [s.lang for s in out[1].spans] == ["en", "es"]
    assert abs(out[1].spans[0].end - len(SAMPLES["en"])) < 12
    assert all(0 <= r.score <= 1 for r in out)


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [(i, SAMPLES["en"], "en") for i in range(5000)] + [(i, SAMPLES["ru"], "ru") for i in range(5000, 5003)]
    rows += [(None, SAMPLES["es"], "es")] * 500
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 50, 5)
    assert model.languages == ["en", "es", "ru"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs)
    one = spark.createDataFrame([("some words",)], "text string")
    assert one.select(language_id.label_languages(F.col("text"), model).alias("l")).first().l.lang == "und"


def test_held_out_accuracy(spark, data_dir):
    found = language_id.document_languages(spark, f"{data_dir}/sf0.01")
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    held_out = found.join(docs, "doc_id").where("held_out")
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
