"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame``. Its result is written and
read again as the next stage's ``docs``; all but the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm import decontaminate, language_id, line_dedup, sentencepiece_codec, simhash
from riverbed.operators.components import stored
from riverbed.session import load_table, new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language the model rejects; fill in ``lang`` where it is missing."""
    judged = language_id.identify(docs, language_id.fit(docs))
    return (judged.where("accepted").withColumn("lang", F.coalesce("lang", "lang_pred"))
            .select(*docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of several lines that an earlier document has; every document stays."""
    return (line_dedup.remove_repeated_chunks(docs)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates only the document with the smallest id stays."""
    groups = simhash.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark texts in at least one word of twenty."""
    found = decontaminate.contamination(docs, load_table(spark, sf_dir, "benchmark"))
    return found.where("NOT contaminated").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every remaining document."""
    return sentencepiece_codec.encode_and_decode(docs, sentencepiece_codec.default_model_file()).drop("decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder, docs = new_work_dir(spark, "corpus"), load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
