from fieldqc.llm.sharding import shard_by_bytes


def test_shards_are_contiguous_and_balanced(spark):
    sizes = [(i, (i * 37) % 101 + (5000 if i == 700 else 0)) for i in range(2000)]
    rows = shard_by_bytes(spark.createDataFrame(sizes, "doc_id long, size long").repartition(7), 8).orderBy("doc_id").collect()
    shards = [r["shard"] for r in rows]
    assert shards == sorted(shards) and set(shards) == set(range(8))
    totals = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(8)]
    assert max(totals) - min(totals) <= 5100
    for s in range(8):
        assert [r["slot"] for r in rows if r["shard"] == s] == list(range(shards.count(s)))


def test_null_negative_repeated_and_missing_rows(spark):
    schema = "doc_id long, size long, shard string, part int, row int"
    odd = [(None, 5, "a", 1, 1), (1, None, "b", 1, 1), (1, 3, "c", 1, 1), (1, 3, "c", 1, 1), (2, -4, "d", 1, 1)]
    rows = shard_by_bytes(spark.createDataFrame(odd, schema), 2).collect()
    assert len(rows) == 5 and {r["shard"] for r in rows} <= {0, 1}
    assert sorted((r["shard"], r["slot"]) for r in rows) == sorted(
        (s, k) for s in (0, 1) for k in range(sum(r["shard"] == s for r in rows)))
    assert shard_by_bytes(spark.createDataFrame([], schema), 2).count() == 0
