"""From raw documents to packed training sequences, one stage after another.

Every stage takes (spark, docs, tables_dir) and works on all rows that the stage
before it kept; its result is written as Parquet and read again by the next. All
stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelscope.llm.jobs import word_tokenizer
from reelscope.llm.language import UNDETERMINED, fit_languages, identify_language
from reelscope.llm.mixing import mix_sources
from reelscope.llm.packing import pack_documents
from reelscope.llm.repeats import cut_at_characters, remove_repeats
from reelscope.llm.simhash import drop_near_duplicates
from reelscope.llm.tables import held_out, read_parquet, stored, stored_positions


def send_texts_in_small_batches(spark: SparkSession) -> None:
    """Several Python processes share an executor's memory with Spark, and each holds a batch of texts or more."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognizable language: null texts and texts without a letter."""
    send_texts_in_small_batches(spark)
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    if not model.languages:  # no labelled text to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model, lang_col="_language", score_col="_language_score")
    return found.where(F.col("_language") != UNDETERMINED).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    send_texts_in_small_batches(spark)
    return drop_near_duplicates(docs, words_per_shingle=4, max_bits=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages of 200 bytes or more that occur elsewhere out of every text; n_chars follows the text.

    A character that loses some of its bytes is dropped whole. A text that was
    null stays null.
    """
    send_texts_in_small_batches(spark)
    found = remove_repeats(docs, kept_col="_kept", removed_col="_removed")
    text = F.when(F.size("_removed") > 0, cut_at_characters("text", "_removed")).otherwise(F.col("text"))
    found = found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Order the documents as a stream that mixes the sources at their target weights."""
    send_texts_in_small_batches(spark)
    mixed = mix_sources(docs, position_col="_position")
    return mixed.repartitionByRange("_position").sortWithinPartitions("_position").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4,096 tokens, in the order in which they are stored.

    Documents that don't come straight from files have no order; their sources are mixed here.
    """
    send_texts_in_small_batches(spark)
    if not docs.inputFiles():
        return pack_documents(docs, word_tokenizer(), source_col="source")
    return pack_documents(stored_positions(docs, "_position"), word_tokenizer(), position_col="_position")


STAGES = [
    ("keep_known_languages", keep_known_languages),
    ("drop_near_copies", drop_near_copies),
    ("cut_repeated_passages", cut_repeated_passages),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_parquet(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
