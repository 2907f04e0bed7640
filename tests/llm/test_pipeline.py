"""Stages of the corpus pipeline."""

from corpus_pipeline import near_duplicates


def test_a_copy_with_one_sentence_replaced_goes(spark):
    words = [f"w{i}" for i in range(200)]
    changed = words[:90] + [f"new{i}" for i in range(15)] + words[105:]
    other = words[:60] + [f"other{i}" for i in range(140)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate((words, changed, other))], "doc_id long, text string")
    assert {r.doc_id for r in near_duplicates(spark, docs, "").collect()} == {0, 2}


def test_texts_are_dealt_once_to_drop_near_duplicates(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(None, text), (None, text), (3, text), (4, "other words")], "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = near_duplicates(spark, docs, "")
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2  # the documents and the ids that stay
        assert sorted((r.doc_id for r in left.collect()), key=str) == [3, 4]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
