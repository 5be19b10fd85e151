"""The corpus pipeline on odd rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import odd_documents, sentence
from tradewatch.session import materialize


def test_every_stage_keeps_the_columns_and_the_last_encodes(spark):
    docs = odd_documents(spark).drop("score")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
        kept[name] = {row["doc_id"] for row in docs.select("doc_id").collect()}
        assert docs.columns == columns or name == "encode"
    assert not kept["language"] & {0, 1, 2, 13}
    assert 6 in kept["near_duplicates"] and not kept["near_duplicates"] & {5 + 2, 8}
    assert all(row["n_tokens"] * 4 == len(row["token_ids"]) > 0 for row in docs.collect())


def test_language_stage_drops_texts_in_no_learned_language(spark, small_dir):
    # The added texts are made up: random letters, and Cyrillic letters in random order.
    letters = random.Random(3)
    write = lambda alphabet: " ".join("".join(letters.choices(alphabet, k=letters.randint(2, 9))) for _ in range(60))
    foreign = [(-i, write(alphabet)) for i, alphabet in enumerate(["abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшыьэюя"] * 10, 1)]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    both = docs.unionByName(spark.createDataFrame([(*row, None) for row in foreign], "doc_id long, text string, lang string"))
    kept = {row["doc_id"] for row in corpus_pipeline.keep_known_language(spark, both, "").collect()}
    assert kept == {row["doc_id"] for row in docs.collect()}


def test_language_stage_keeps_all_texts_with_letters_when_none_is_labelled(spark):
    docs = odd_documents(spark).withColumn("lang", F.lit(None).cast("string"))
    kept = {row["doc_id"] for row in corpus_pipeline.keep_known_language(spark, docs, "").collect()}
    assert kept == set(range(15)) - {0, 1, 2, 13}


def repeated_and_unnamed(spark):
    """Made-up texts: 1 is stored twice, 2 holds two texts, 3 copies 1, and two have no id."""
    texts = [(1, 1), (1, 1), (2, 2), (2, 3), (3, 1), (None, 1), (None, 4)]
    return spark.createDataFrame([(i, sentence(seed, 100), "s") for i, seed in texts], "doc_id long, text string, source string")


def test_near_duplicates_with_null_and_repeated_ids(spark):
    kept = corpus_pipeline.drop_near_duplicates(spark, repeated_and_unnamed(spark), "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter(
        (i, sentence(seed, 100)) for i, seed in [(1, 1), (2, 2), (2, 3), (None, 1), (None, 4)]
    )


def test_mix_counts_each_row_with_null_and_repeated_ids(spark):
    # A single source gets all its words once.
    docs = repeated_and_unnamed(spark)
    mixed = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    assert Counter(mixed) == Counter(docs.collect())
