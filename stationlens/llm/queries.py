"""Corpus jobs over a data folder: each applies one operator to a whole table and returns its result.

A data folder holds ``documents``, ``labels``, ``pages`` and ``benchmark`` as Parquet. Jobs that tokenise use
the files ``byte_bpe_50k`` (.json and .tiktoken) and ``piece_bpe_32k.model`` in the folder named by the environment
variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.llm import (
    byte_bpe,
    language_crf,
    quality_divergence,
    quality_model,
    ranked_search,
    repeated_passages,
    shingle_join,
    surrogates,
    template_leaks,
    token_alignment,
    token_files,
    warc_archive,
    window_packing,
)
from stationlens.session import fresh_work_dir

SURROGATE_KEY_SETTING = "spark.stationlens.surrogateKey"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind the surrogates; the default serves trials only."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "trial")


def _fold(folds: int, held_out: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == held_out


def prose_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like ordinary prose, with the statistics behind the verdict."""
    return quality_divergence.filter_by_divergence(read_table(spark, data_dir, "documents"), fresh_work_dir(spark, "prose"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document and of its parts, learnt from three quarters of the labelled rows."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _fold(4, 2))
    model = language_crf.learn_languages(docs, ~F.col("held_out"))
    labelled = language_crf.label_languages(docs, model, keep=("doc_id", "held_out"))
    return labelled.select("doc_id", "held_out", "lang_pred", "score", "spans")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is a good one, learnt from four fifths of the labelled rows."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", _fold(5, 0))
    labelled = docs.join(read_table(spark, data_dir, "labels").select("doc_id", "quality"), "doc_id")
    model = quality_model.learn_quality(labelled, ~F.col("held_out"))
    return quality_model.score_quality(docs, model, keep=("doc_id", "held_out"))


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compact token files and report what the files hold."""
    docs, work = read_table(spark, data_dir, "documents"), fresh_work_dir(spark, "tokens")
    index = token_files.write_token_files(docs, tokenizer_path(), f"{work}/files", work)
    return token_files.id_digests(token_files.read_token_files(spark, f"{work}/files", index, id_type=dict(docs.dtypes)["doc_id"]))


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training windows of 1024 tokens."""
    return window_packing.pack_texts(read_table(spark, data_dir, "documents"), tokenizer_path())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return shingle_join.similar_texts(read_table(spark, data_dir, "documents"), fresh_work_dir(spark, "similar"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, storing equal payloads once, and report what the archives hold."""
    pages, work = read_table(spark, data_dir, "pages"), fresh_work_dir(spark, "warc")
    index = warc_archive.write_archives(pages, f"{work}/archives", work)
    id_type = dict(pages.dtypes)["page_id"]
    records = warc_archive.read_records(index, f"{work}/archives", with_payload=False)
    return records.select(F.col("page_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(id_type).alias("refers_to"))


def private_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data, and where these stand."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key(spark))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 35 words and more that also stand elsewhere."""
    return repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"), fresh_work_dir(spark, "repeats"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, verbatim or with other names and numbers."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return template_leaks.find_leaks(docs, items, fresh_work_dir(spark, "leaks"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the byte-level token ids of all documents, and of the bytes that these ids decode to."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    tokens = byte_bpe.decode_ids(byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, and how common these matches are."""
    docs = read_table(spark, data_dir, "documents")
    aligned = token_alignment.align_tokens(docs, tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
    return token_alignment.alignment_scores(aligned, fresh_work_dir(spark, "alignment"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return ranked_search.rank_texts(docs, items, fresh_work_dir(spark, "search"))
