"""Stages of the corpus pipeline on small documents that the tests make up."""

import random

import corpus_pipeline

RNG = random.Random(13)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n=80):
    return " ".join("".join(RNG.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(k, t, None, "web", len(t or "")) for k, t in rows], SCHEMA)


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_near_copies_are_judged_by_row_not_by_id(spark):
    a, b, c = words(), words(), words()
    docs = table(spark, [(3, a), (5, a), (5, b), (7, c), (7, c), (None, a), (None, None), (9, "")])
    out = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert out.columns == docs.columns
    assert kept(out) == sorted([(3, a), (5, b), (7, c), (9, "")], key=repr)
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").isEmpty()


def test_leaks_are_judged_by_row_not_by_id(spark, tmp_path):
    item, clean = words(30), words()
    spark.createDataFrame([("i1", item), (None, None)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = table(spark, [(1, f"{clean} {item} {clean}"), (1, clean), (None, clean), (2, None)])
    out = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert kept(out) == sorted([(1, clean), (None, clean), (2, None)], key=repr)
    assert corpus_pipeline.drop_contaminated(spark, docs.limit(0), str(tmp_path)).isEmpty()


def test_lines_stay_once_and_empty_documents_go(spark):
    x, y = words(), words()
    docs = table(spark, [(1, f"{x}\n{y}"), (2, x), (3, None), (4, ""), (4, f"{y}\nnew")])
    out = corpus_pipeline.keep_lines_once(spark, docs, "")
    assert kept(out) == sorted([(1, f"{x}\n{y}"), (3, None), (4, ""), (4, "new")], key=repr)
    assert {r.n_chars for r in out.filter("text = 'new'").collect()} == {3}


def test_documents_without_letters_go(spark):
    docs = table(spark, [(1, None), (2, "12 ½ ² Ⅷ"), (3, words())])
    assert [k for k, _ in kept(corpus_pipeline.identify_language(spark, docs, ""))] == [3]


def test_whole_pipeline_on_odd_rows(spark, tmp_path):
    rows = [(1, words()), (1, words()), (None, words()), (2, None), (3, "")]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((p.doc_id for p in pieces), key=repr) == [1, 1, None]
