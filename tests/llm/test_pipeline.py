"""Stages of the corpus pipeline on unusual inputs."""

import random

import corpus_pipeline


def test_labels_of_one_class_drop_no_documents(spark, tmp_path):
    # made-up documents, of which only toxic ones are labelled
    docs = spark.createDataFrame([(i, f"plain text {i}") for i in range(40)], "doc_id long, text string")
    docs.where("doc_id < 20").selectExpr("doc_id", "1 as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 40


def test_near_copies_under_one_id(spark):
    rng = random.Random(8)
    page = lambda: " ".join(rng.choice(["tree", "river", "stone", "cloud", "bird", "road", "lamp"]) for _ in range(80))
    first, other = page(), page()
    docs = spark.createDataFrame([(1, first, "a"), (2, first + " end", "b"), (2, other, "c"), (3, None, "d"), (None, page(), "e"),
                                  (4, first + " the end", "f"), (4, first + " an end", "g")], "doc_id long, text string, _id string")
    kept = corpus_pipeline.drop_similar(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r._id for r in kept.collect()}
    assert len(found) == 4 and {"c", "d", "e"} < found  # and one of the four that are alike
