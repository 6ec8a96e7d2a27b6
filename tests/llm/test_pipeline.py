"""The cleaning pipeline on small made-up documents, odd rows included. The insult and the card number are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockflow.llm import exact_dedup, simhash

WORDS = "the of and river house walks green stone light under morning garden paper little north".split()
CARD = "4111111111111111"


def sentence(n):
    return " ".join(random.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 1 to 200 carry labels; those that follow are odd."""
    random.seed(5)
    texts = [sentence(40) + (" you moron " if k % 4 == 1 else " ") + sentence(5) for k in range(1, 201)]
    clean = sentence(60)
    texts += [clean, f" {clean}\n", clean + " end", None, "", f"card {CARD} of {sentence(30)}", f"{sentence(20)} m0r0n {sentence(20)}"]
    docs = spark.createDataFrame([(k, x, "en", "host", len(x or "")) for k, x in enumerate(texts, 1)], "doc_id long, text string, lang string, source string, n_chars long")
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    labels = docs.where("doc_id <= 200").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 4 == 1).cast("int").alias("toxic"))
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not {k for k in kept["toxicity"] if k <= 200 and k % 4 == 1} and 207 not in kept["toxicity"]
    assert {k for k in range(1, 201) if k % 4 != 1} | {201, 202, 203, 204, 205, 206} == set(kept["toxicity"])
    # The longest of equal texts stays; of NULL and empty texts the first.
    assert kept["toxicity"].keys() - kept["exact copies"].keys() == {201, 205}
    assert kept["exact copies"].keys() >= kept["near copies"].keys() > {204, 206}
    assert CARD in kept["near copies"][206] and CARD not in kept["personal data"][206]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == set(kept["personal data"])
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(kept["personal data"])


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).isEmpty()


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, simhash.drop_near_copies])
def test_no_text_is_lost_where_ids_repeat_or_are_missing(spark, drop):
    random.seed(6)
    same, one, two, three = (sentence(50) for _ in range(4))
    rows = [(1, same), (2, same), (2, one), (None, same), (None, two), (3, three), (3, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"_dropped": F.lit(1), "kept": F.lit("x"), "dropped": F.lit(2)})
    found = drop(docs)
    assert found.columns == docs.columns and {r.text for r in found.collect()} == {same, one, two, three}
