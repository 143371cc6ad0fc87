from pyspark.sql import functions as F

import corpus_pipeline
from fieldqc.sources.tables import read_table


def test_stages_keep_the_columns_and_lose_only_what_they_reject(spark, odd):
    docs = read_table(spark, odd, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, odd).collect(), docs.schema)
        assert docs.columns == columns, name
        after = docs.count()
        assert 0.8 * before < after <= before, name
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == before


def test_a_stage_drops_only_what_it_rejects(spark, make_docs, prose, tmp_path):
    """Rows without an id, and rows that share one but not their text."""
    leaked = prose(40)
    texts = [prose(80) for _ in range(40)]
    copied = texts[0] + " once more"
    docs = make_docs([*texts, copied, texts[0], leaked + " " + prose(60), "\n".join(["same line again and again"] * 50), None]).select("doc_id", "text", "lang", "source", F.lit(1).alias("n_chars"))
    rows = docs.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.lit(None).cast("long")).otherwise(7))
    spark.createDataFrame([("i", leaked)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def kept(stage, docs):
        out = dict(corpus_pipeline.STAGES)[stage](spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        return sorted((r["text"] or "" for r in out.collect()))
    everything = sorted((r["text"] or "" for r in rows.collect()))
    repeated = next(t for t in everything if t.startswith("same line"))
    assert kept("quality rules", rows) == [t for t in everything if t not in ("", repeated)]
    left = kept("near copies", rows)
    assert len(left) == len(everything) - 2 and set(everything) - set(left) in ({copied}, {texts[0]})
    assert kept("benchmark decontamination", rows) == [t for t in everything if not t.startswith(leaked)]
    assert kept("personal data", rows) == everything
    assert dict(corpus_pipeline.STAGES)["best-fit packing"](spark, rows, "").where("start = 0").count() == len(everything)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, rows.limit(0), str(tmp_path)).count() == 0, name


def test_labelled_good_documents_pass_the_quality_stage(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    labels = {r["doc_id"]: r["quality"] for r in read_table(spark, sf01, "labels").collect()}
    kept = {r["doc_id"] for r in corpus_pipeline.STAGES[0][1](spark, docs, sf01).collect()}
    good = [i for i, q in labels.items() if q == 1]
    bad = [i for i, q in labels.items() if q == 0]
    assert sum(i in kept for i in good) >= 0.99 * len(good)
    assert sum(i in kept for i in bad) <= 0.05 * len(bad)


def test_whole_run_on_documents(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).where("offset + length > 1024").count() == 0
