"""From raw documents to training windows: filter, deduplicate, decontaminate, mask and pack.

``STAGES`` lists the steps in order. Each takes the documents that the step before kept; ``run`` writes each
result below the session's checkpoint folder and reads it again, so that a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.llm import quality_model, shingle_join, surrogates, template_leaks, window_packing
from stationlens.llm.queries import read_table, surrogate_key, tokenizer_path
from stationlens.session import fresh_work_dir, materialize


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with numbered column names, which no result column can clash with, and the name of its text."""
    return docs.toDF(*(f"_{i}" for i in range(len(docs.columns)))), f"_{docs.columns.index('text')}"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learnt from the labelled ones, rejects.

    Null and empty texts are scored like any other; equal texts get equal scores. Without labels of both
    kinds all documents stay.
    """
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    model = quality_model.learn_quality(docs.select("doc_id", "text").join(labels, "doc_id"), F.lit(True))
    rows, text = _numbered(docs)
    good = quality_model.score_quality(rows, model, text_col=text, keep=tuple(rows.columns)).filter("predicted = 1")
    return good.select(rows.columns).toDF(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Null texts and texts without words are copies of nothing and stay.
    """
    work = fresh_work_dir(spark, "similar")
    groups = shingle_join.similar_texts(docs, work)
    copies = materialize(groups.filter("component_id <> doc_id").select("doc_id"), f"{work}/copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts contain none."""
    leaks = template_leaks.find_leaks(docs, read_table(spark, sf_dir, "benchmark"), fresh_work_dir(spark, "leaks"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data, the same ones in repeated texts; null texts stay null."""
    rows, text = _numbered(docs)
    return surrogates.replace_personal_data(rows, surrogate_key(spark), text_col=text).select(rows.columns).toDF(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents into training windows, with the ids of each piece.

    A null or empty text is packed as its end id alone, repeated texts once each.
    """
    return window_packing.pack_texts(docs, tokenizer_path(), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("private data", replace_private_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, work = read_table(spark, sf_dir, "documents"), fresh_work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{work}/{number}")
    return docs
