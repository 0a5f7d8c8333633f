"""The stages from raw documents to sequences, on the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (0, "", "en", "src0", 0)], docs.schema)
    docs = docs.union(odd).union(docs.limit(3)).withColumn("score", F.lit(1)).withColumn("leader", F.lit("x"))
    counts = [docs.count()]
    for name, stage in pipeline.STAGES:
        after = pipeline.stored(stage(spark, docs, sf0001), "stage")
        counts.append(after.count())
        if stage is not pipeline.pack_sequences:
            assert after.columns == pipeline.DOCUMENT
        before, docs = docs, after
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert rebuilt(docs) == sorted(w for r in before.collect() if (w := (r.text or "").encode().split()))


def rebuilt(sequences):
    """The words of every document row, put together from the sequences that hold them."""
    parts = {}
    for r in sequences.collect():
        words = r.text.encode().split()
        for p in r.pieces:
            parts.setdefault(p.row, []).append((p.first_word, words[p.position : p.position + p.n_words]))
    return sorted([w for _, part in sorted(found) for w in part] for found in parts.values())


def test_run_returns_the_words_of_the_mix(spark, sf0001, monkeypatch):
    mixed = []
    kept = pipeline.mix_sources
    monkeypatch.setattr(pipeline, "STAGES", [(n, (lambda *a: mixed.append(kept(*a)) or mixed[0]) if f is kept else f) for n, f in pipeline.STAGES])
    sequences = pipeline.run(spark, sf0001)
    assert rebuilt(sequences) == sorted(r.text.encode().split() for r in mixed[0].collect())


def test_stages_take_empty_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, sf0001).isEmpty()


def test_unrepeated_documents_stay_as_they_are(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    cut = pipeline.cut_repeated_passages(spark, docs, sf0001).join(docs.select("doc_id", F.col("text").alias("before")), "doc_id")
    assert cut.where("text = before").count() > 0.5 * docs.count()
    assert cut.where("length(text) > length(before)").isEmpty()
