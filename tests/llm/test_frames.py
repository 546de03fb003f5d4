from lullwatch.llm import frames


def test_total_before_equals_a_running_sum(spark, monkeypatch):
    monkeypatch.setattr(frames, "SPAN", 7)
    values = {key: key * key % 11 for key in range(0, 100, 3)}
    rows = spark.createDataFrame([*values.items()], "key long, value long").repartition(5)
    found = frames.total_before(rows, "key", "value", "before").collect()
    assert {row["key"]: row["before"] for row in found} == {key: sum(v for k, v in values.items() if k < key) for key in values}
