import corpus_pipeline as cp


def test_each_decision_takes_effect(spark, tmp_path):
    # Documents made up for the test.
    word = lambda kind, n: " ".join(f"{kind}{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}x" for i in range(n))
    item = word("bench", 30)
    near = word("near", 60).split()
    in_lines = lambda words, n: "\n".join(" ".join(words[i:i + n]) for i in range(0, len(words), n))
    rows = [(1, word("clean", 80), "en", "s", 1), (2, "12345 67890", "en", "s", 1), (3, None, "en", None, None),
            (4, f"{word('clean', 80)}\n{word('other', 40)}", "en", "s", 1), (5, item + " " + word("tail", 20), None, "s", 1),
            (6, in_lines(near, 2), None, "s", 1), (7, in_lines(near, 3) + "\nmore", "en", "s", 1),
            (None, word("noid", 30), "en", "s", 1), (8, word("clean", 80), "en", "s", 1), (1, word("clean", 80), "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in cp.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        kept.append(sorted((r.doc_id or 0 for r in out.collect())))
        docs = spark.createDataFrame(out.collect(), docs.schema)
    assert kept == [[0, 1, 1, 4, 5, 6, 7, 8], [0, 1, 1, 4, 5, 6, 7], [0, 1, 4, 5, 6], [0, 1, 4, 6]]
    assert {r.doc_id: r.text for r in docs.collect()}[4] == word("other", 40)
    pieces = cp.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.collect()} == {None, 1, 4, 6}


def test_documents_stay_when_none_names_a_language(spark):
    rows = [(1, "some clean words", None), (2, "чистый текст", None), (3, "12345 67890", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(tuple(r) for r in cp.keep_known_languages(spark, docs, "").collect()) == rows[:2]


def test_no_documents(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert cp.run(spark, str(tmp_path)).count() == 0
