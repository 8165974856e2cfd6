"""The corpus pipeline on small tables with odd rows."""

import corpus_pipeline as pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, count string"


def words(start, n=60):
    return " ".join(f"{'abcdefghij'[(start + i) % 10]}{'klmnopqrst'[(start * i) % 10]}word" for i in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, None, "x") for i, t, lang, source in rows], DOCUMENTS)


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, [(1, words(1), "en", "a"), (2, words(1), None, "b"), (3, words(2), "en", "a"),
                         (3, words(2), "en", "a"), (4, None, None, None), (5, "", "en", "a"),
                         (None, words(3), "en", "a")])
    kept = pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4]
    assert pipeline.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0


def test_the_kept_row_of_a_repeated_id_does_not_depend_on_row_order(spark):
    rows = [(3, words(k), "en", f"s{k}") for k in range(1, 9)]
    kept = [pipeline.keep_one_of_each_group(spark, table(spark, rows[::way]).repartition(3), "").collect()
            for way in (1, -1)]
    assert [r.text for r in kept[0]] == [r.text for r in kept[1]] == [min(words(k) for k in range(1, 9))]


def test_rejected_texts_go_whatever_their_id(spark, scratch):
    # Made-up texts; "grubbish" stands in for abuse.
    bad = lambda i: f"{words(i + 50)} grubbish grubbish {words(i, 5)}"
    rows = [(i, words(i), "en", "a") for i in range(40)] + [(100 + i, bad(i), "en", "b") for i in range(40)]
    rows += [(None, bad(41), "en", "a"), (None, words(41), "en", "a"), (7, bad(42), "en", "a"), (None, "12", "en", "a")]
    spark.createDataFrame([(i, 1, int(i >= 100)) for i in (*range(30), *range(100, 130))],
                          "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = table(spark, rows)
    kept = {(r.doc_id, r.text) for r in pipeline.drop_toxic(spark, docs, scratch).collect()}
    assert {(None, words(41)), (7, words(7))} <= kept and not any("grubbish" in t for _, t in kept)
    assert (None, "12") not in {(r.doc_id, r.text) for r in pipeline.keep_known_languages(spark, docs, "").collect()}


def test_lettered_texts_stay_if_no_language_is_known(spark):
    docs = table(spark, [(1, words(1), None, "a"), (2, "é", None, "a"), (3, None, None, "a"), (4, "12 ?", None, "a")])
    assert {r.doc_id for r in pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_pipeline_drops_rejected_documents_and_packs_the_rest(spark, scratch):
    # Made-up texts; "grubbish" stands in for abuse.
    rows = [(i, words(i), "en", "a" if i % 3 else None) for i in range(40)]
    rows += [(100 + i, f"{words(i + 50)} grubbish grubbish {words(i, 5)}", "en", "b") for i in range(40)]
    rows += [(200, None, None, None), (201, "", "en", "a"), (202, "12 34 !", "en", "a"),
             (203, words(7) + " ", "en", "b"), (39, words(39), "en", "a"),
             (204, " ".join(words(i, 997) for i in range(60, 80)), None, "c")]
    table(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 100)) for i in (*range(30), *range(100, 130))],
                          "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    pieces = pipeline.run(spark, scratch).toPandas()
    kept = set(pieces.doc_id)
    assert not kept & {200, 201, 202, 203, *range(100, 140)} and 204 in kept and 7 in kept
    whole = pieces.groupby("doc_id").agg({"length": "sum", "doc_tokens": "first"})
    assert (whole.length == whole.doc_tokens).all()


def test_empty_tables_give_empty_results(spark, scratch):
    table(spark, []).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert pipeline.run(spark, scratch).count() == 0
