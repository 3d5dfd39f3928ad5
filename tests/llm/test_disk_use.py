"""Shuffled texts must not pile up on disk."""

from tripscope.llm.suffix_dedup import remove_repeats


def test_cutting_texts_does_not_depend_on_earlier_shuffles(spark):
    repeated = "".join(chr(97 + k * k % 26) + str(k) for k in range(60))  # made up for the test
    docs = spark.createDataFrame([(k, f"text {k} {repeated} end {k}") for k in range(4)], "doc_id long, text string")
    cut = remove_repeats(spark, docs)
    assert cut._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert [r.n_removed > 100 for r in cut.orderBy("doc_id").collect()] == [False, True, True, True]
