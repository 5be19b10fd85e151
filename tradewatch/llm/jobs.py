"""Jobs over a folder of text tables; each takes (spark, data_dir) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.llm import bpe, html_content, language, mixing, near_duplicates, lexical_search, personal_data, pitman_yor, quality, repeated_passages, vector_duplicates, web_archive, whitening


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of each document's token ids and of the text they decode to."""
    encode, decode = bpe.codec_columns(spark, vocabulary_path())
    encoded = read(spark, data_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode("ids").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    return mixing.mix_sources(read(spark, data_dir, "documents")).drop("source")


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document, and whether the group keeps it."""
    return near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is good enough to train on."""
    docs = read(spark, data_dir, "documents")
    model = quality.train_quality_model(docs, read(spark, data_dir, "labels"))
    rated = quality.apply_quality_rules(docs.select("doc_id", "text"), model)
    counts = [f"statistics.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return rated.select("doc_id", *counts, "base_failed", "kept", "quality")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train_language_model(docs.filter(~held_out))
    found = language.identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, how often by kind, and a digest of the fixed patterns' spans."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs, personal_data.train_segment_model(docs))
    counts = [f"personal_data.n_{kind}" for kind in personal_data.KINDS]
    digest = F.sha2(F.col("personal_data.base").cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), "personal_data.spans")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and list the records without their payload."""
    folder = web_archive.archive_folder(spark)
    archives = web_archive.write_archives(read(spark, data_dir, "pages"), folder)
    records = web_archive.read_archives(spark, archives, folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_content.extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def near_duplicates_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each embedding and its number of direct links."""
    return vector_duplicates.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def repeated_passages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the passages that occur more than once."""
    return repeated_passages.remove_repeated_passages(read(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item by their shared terms."""
    return lexical_search.search_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's coordinates along the 16 strongest components, scaled to unit variance, one row per component."""
    white = whitening.whiten_vectors(read(spark, data_dir, "embeddings"))
    return white.select(
        "vec_id", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"), "identity_error",
        F.inline(F.expr("transform(whitened, (w, i) -> named_struct('component', int(i + 1), 'whitened', w, 'explained', explained[i]))")),
    ).select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to a language model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return pitman_yor.score_texts(read(spark, data_dir, "documents"), held_out)
