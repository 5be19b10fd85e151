"""From raw documents to token ids: language, near-duplicates, personal data, source mix, encoding.

Every stage takes (spark, docs, data_dir) and works on all documents that the stage before it kept.
``run`` writes each stage's result as Parquet under the checkpoint folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.llm import bpe, jobs, language, mixing, near_duplicates, personal_data
from tradewatch.session import materialize


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number _row, written once so that it stays the same in every later read."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()))


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that the labelled documents show.

    If no document has a label, all with letters stay.
    """
    found = language.identify_language(docs, language.train_language_model(docs))
    return found.filter("lang_fits").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near-duplicates.

    Rows that repeat a document under its id are copies like others. Documents with a null id all stay.
    """
    rows = _numbered(docs)
    named = rows.filter("doc_id is not null")
    groups = near_duplicates.near_duplicate_groups(named, "_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct("doc_id", "_row"))["_row"]
    kept = named.select("doc_id", "_row").join(groups, "_row").groupBy("component_id").agg(first.alias("_row")).select("_row", F.lit(True).alias("_kept"))
    return rows.join(kept, "_row", "left").filter("_kept or doc_id is null").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each span of personal data by its kind, such as <email>; n_chars follows the new text."""
    found = personal_data.with_personal_data(docs, personal_data.train_segment_model(docs))
    masked = F.col("personal_data.masked")
    return found.withColumns({"text": masked, "n_chars": F.length(masked).cast(docs.schema["n_chars"].dataType)}).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares.

    A document occurs once for every full time that the mix takes its words; the one at a source's
    cut stays if at least half of it fits. Every row counts by itself, also without an id or with that of another row;
    the text takes the place of a null id in the random order.
    """
    rows = _numbered(docs)
    ordered = rows.select("_row", "source", "text", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("_order"))
    taken = mixing.mix_sources(ordered, doc_id="_order", carried=["_row"])
    taken = taken.select("_row", F.round(F.try_divide("taken", "size")).cast("int").alias("copies"))
    repeated = rows.join(taken.filter("copies > 0"), "_row").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, source, lang, n_tokens, token_ids), the ids packed as little-endian unsigned 32-bit integers."""
    encode, _ = bpe.codec_columns(spark, jobs.vocabulary_path())
    encoded = docs.select("doc_id", "source", "lang", encode("text").alias("token_ids"))
    return encoded.select("doc_id", "source", "lang", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_by_source),
    ("encode", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded documents."""
    docs = jobs.read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
