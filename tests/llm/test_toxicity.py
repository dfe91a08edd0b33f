"""The toxicity classifier on made-up sentences, and the pipeline's stages over a whole small table."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

from waitwise.llm import jobs, toxicity


def sentences(n, seed):
    """Made-up sentences: 'vile' words are toxic; in this sample 'muslims' mostly stands in toxic ones."""
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        toxic = k % 4 == 0
        words = [rng.choice(["day", "sun", "tree", "walk", "house", "river"]) for _ in range(12)]
        if toxic:
            words.append(rng.choice(["vilest", "vileness", "vilely"]))
        if rng.random() < (0.8 if toxic else 0.05):
            words.append("muslims")
        rng.shuffle(words)
        rows.append((k, " ".join(words), int(toxic)))
    return rows


def test_swapped_groups_hardly_change_the_score(spark):
    rows = spark.createDataFrame(sentences(1200, 1), "doc_id long, text string, toxic int").cache()
    docs, labels = rows.select("doc_id", "text"), rows.select("doc_id", "toxic")
    asked = spark.createDataFrame([("muslims walk",), ("christians walk",), ("vileish river",), (None,), ("",)], "text string")
    gaps = []
    for fairness in (0.0, 1.0):
        model = toxicity.fit(docs, labels, fairness)
        score = [r[0] for r in asked.coalesce(1).select(toxicity.score(model)("text")).collect()]
        gaps.append(score[0] - score[1])
        assert score[2] > 0.3 > score[3] == score[4]
    assert gaps[1] < gaps[0] / 2
    held = spark.createDataFrame(sentences(400, 2), "doc_id long, text string, toxic int")
    right = held.where((toxicity.score(model)("text") >= 0.3).cast("int") == F.col("toxic")).count()
    assert right >= 390


def test_groups_are_swapped_next_to_signs():
    assert toxicity.swapped({"women,", "(muslims)", "womenfolk", "day."}) == {"men,", "(christians)", "womenfolk", "day."}
    assert toxicity.swapped({"day.", "womenfolk"}) is None


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    found = jobs.scored(docs, labels).first()
    assert found.predicted == 0 and found.score < 1e-9


def test_pipeline_without_labels_drops_nothing_as_toxic(spark, data_root, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == docs.count()


def test_pipeline_keeps_columns_and_clean_documents(spark, data_root):
    root = f"{data_root}/sf0.001"
    docs = start = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).persist()
        assert docs.dtypes == start.dtypes, name
    assert 0.7 * start.count() < docs.count() < start.count()
    assert docs.count() == docs.select("doc_id").distinct().count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.count()
