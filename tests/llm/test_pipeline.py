import corpus_pipeline


def test_every_stage_takes_effect(spark, data_root):
    folder, before, docs = f"{data_root}/odd", None, None
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, folder), name.replace(" ", "_"))
        counts.append(docs.count())
        if name != "pack":
            assert docs.columns == columns
        if name == "near copies":
            before = docs.select("doc_id").distinct().count()
    assert counts[0] > counts[1] > counts[2] > counts[3] and before == counts[3]
    assert {"doc_id", "sequence_id", "offset"} <= set(docs.columns)


def test_near_copies_are_dropped_row_by_row(spark, scratch):
    # Made-up texts: three near copies of "a" and two of "b", under ids that repeat or are missing.
    text = lambda name, end: " ".join([f"{name}{k}" for k in range(100)] + [end])
    rows = [(1, text("a", "x")), (2, text("a", "y")), (2, text("c", "x")), (None, text("a", "z")), (None, text("b", "x")), (None, text("b", "y")), (3, None), (3, "")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    kept = corpus_pipeline.without_near_copies(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch).collect()
    assert sorted((str(r.doc_id), (r.text or "")[:1]) for r in kept) == [("1", "a"), ("2", "c"), ("3", ""), ("3", ""), ("None", "b")]
