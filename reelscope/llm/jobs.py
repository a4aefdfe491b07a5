"""Corpus jobs over a folder of Parquet tables: documents, pages, labels and embeddings.

Each job takes (spark, tables_dir) and runs one operator over its whole table.
Where an operator returns texts, tokens or files, the job reports their digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelscope.llm import alignment, html, language, mixing, packing, quality, repeats, simhash, toxicity, vectors, warc
from reelscope.llm.tables import held_out, read_parquet, stored
from reelscope.workspace import new_run_dir

TOXIC_FROM = 0.3


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer() -> str:
    """The word-level BPE tokenizer that documents are packed with."""
    return tokenizer_file("word_bpe_49k.json")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, equal pages as revisits, and report the records read back."""
    folder = warc.archive_folder(new_run_dir(spark, "warc"))
    records = warc.read_archives(warc.write_archives(read_parquet(spark, tables_dir, "pages"), folder))
    row = "try_cast(substring({}, 9) as long)"
    return records.select(
        F.expr(row.format("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr(row.format("refers_to")).alias("refers_to"), "target_uri",
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near duplicates."""
    found = simhash.simhash_components(read_parquet(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, tables_dir: str, labels_learned: int = 250_000) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that aren't held out.

    Beyond `labels_learned` labels, a sample of about that many is learned from,
    drawn by a hash of the id: so few ids go to the texts, not the texts to them.
    """
    docs = read_parquet(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_parquet(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic in (0, 1)")
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, labels.count()))) < labels_learned)
    learned = docs.join(F.broadcast(sample), "doc_id").select("text", "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(learned))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_passages",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 4,096 tokens."""
    pieces = packing.pack_documents(read_parquet(spark, tables_dir, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = html.extract_text(read_parquet(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of 0.98 or more; the smallest id of each is kept."""
    found = vectors.similar_vectors(read_parquet(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    table = read_parquet(spark, tables_dir, "embeddings")
    return vectors.nearest_vectors(table.where("vec_id % 20 = 0"), table)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that aren't held out."""
    docs = read_parquet(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_language(docs.drop("lang"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once all passages of 200 bytes or more that occur elsewhere are gone."""
    found = repeats.remove_repeats(read_parquet(spark, tables_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a stream that mixes the sources, small ones lifted."""
    return mixing.mix_sources(read_parquet(spark, tables_dir, "documents").select("doc_id", "source"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common its matches are in the whole corpus."""
    docs = read_parquet(spark, tables_dir, "documents")
    aligned = alignment.align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    weighed = alignment.weigh_links(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep: those with enough words and few repeats that the weighed rules find more likely good than poor."""
    measured = stored(quality.measure_texts(read_parquet(spark, tables_dir, "documents")), "text-measures")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = quality.judge_texts(measured, quality.learn_votes(measured.where(~failed)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality",
    )
