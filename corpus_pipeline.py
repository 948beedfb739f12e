"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve every input column,
regardless of its name. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quayside.llm import jobs
from quayside.llm.common.workspace import Workspace, stored
from quayside.llm.mixing import apply_rates, compute_mixing_rates
from quayside.llm.quality_rules import drop_low_quality
from quayside.llm.repeated_spans import remove_repeats
from quayside.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the remaining repeated spans and drop documents that lose all their text.

    A repeated span is removed if it has at least 400 bytes or more than 50 words.
    """
    return remove_repeats(docs, min_words=51).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the largest sample without replacement that matches the target language weights.

    Empty documents are kept.
    """
    classifier = jobs.train_language_classifier(spark, sf_dir)
    return apply_rates(
        docs, compute_mixing_rates(docs, classifier, jobs.LANGUAGE_WEIGHTS, max_rate=1)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Empty text yields one end token."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeats),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply STAGES to the documents in `sf_dir`, materialising each stage's output to storage."""
    docs = jobs.table(spark, sf_dir, "documents")
    previous_tables = []
    *intermediate_stages, (_, final_stage) = STAGES
    with Workspace(spark, "pipeline") as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
            workspace.drop(*previous_tables)
            previous_tables = [docs]
        return stored(final_stage(spark, docs, sf_dir))
