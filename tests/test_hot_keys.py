from bankflow.operators import hot_keys


def test_totals_of_frequent_and_rare_keys(spark):
    rows = spark.createDataFrame([("hot",)] * 3000 + [(None,)] * 5 + [(f"k{i}",) for i in range(50)] * 2, "key string")
    totals = rows.groupBy("key").count()
    joined = hot_keys.join_totals(rows, totals, "key", "count").distinct().collect()
    assert {r["key"]: r["count"] for r in joined} == {"hot": 3000, None: 5} | {f"k{i}": 2 for i in range(50)}
    assert hot_keys.join_totals(rows, totals, "key", "count").count() == rows.count()
