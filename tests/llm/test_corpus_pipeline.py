"""The stages of the corpus pipeline over a small folder of tables, and over odd rows made up for the test."""

import corpus_pipeline as pipeline


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").persist()
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    clean = pipeline.drop_toxic(spark, docs, folder).persist()
    kept = {r.doc_id for r in clean.select("doc_id").collect()}
    assert not [i for i, toxic in labels.items() if not toxic and i not in kept]
    assert 2 * sum(i not in kept for i, toxic in labels.items() if toxic) > sum(labels.values())
    single = pipeline.drop_near_duplicates(spark, clean, folder).persist()
    assert 0 < single.count() < clean.count() and single.schema == docs.schema
    masked = pipeline.mask_personal_data(spark, pipeline.drop_repeated_passages(spark, single, folder), folder)
    assert masked.columns == docs.columns and masked.count() == single.count()
    assert masked.filter("n_chars != length(text)").isEmpty()


def test_passages_of_over_50_words_go(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage, short, han = words("s", 51), words("k", 50), "".join(chr(0x4E00 + 7 * i) for i in range(60))
    texts = [f"{words('a', 9)} {passage} {words('b', 70)}", f"{words('c', 80)}\n({passage}). {short} end", f"{short} {words('d', 5)}",
             f"一{han}二", f"三{han}四", passage + "é", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert got == {0: f"{words('a', 9)} {words('b', 70)}", 1: f"{words('c', 80)} {short} end", 2: texts[2], 3: "一二", 4: "三四",
                   5: passage + "é", 6: ""}


def test_run_on_odd_rows(spark, workdir):
    rows = [(1, None, None, 3), (2, "", "x", 0), (2, "", "x", 0), (None, "a b c", "x", 5), (4, "é" * 900, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    packed = pipeline.run(spark, workdir)
    assert packed.count() == 5 and packed.select("sequence_id").distinct().count() == 1
