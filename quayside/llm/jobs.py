"""Jobs that run each operator with production settings over a full table in `data_dir`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from quayside.llm.common.documents import sample_by_hash
from quayside.llm.embeddings import embedding_duplicates
from quayside.llm.extraction import extract_main_text
from quayside.llm.language_model import score_texts, train_language_model
from quayside.llm.mixing import (
    DomainClassifier,
    compute_mixing_rates,
    train_domain_classifier,
)
from quayside.llm.packing import cut_pieces, pack_pieces
from quayside.llm.quality_ranking import rank_by_labels
from quayside.llm.quality_rules import evaluate_quality
from quayside.llm.repeated_spans import find_repeats
from quayside.llm.simhash import find_near_duplicate_groups
from quayside.llm.url_filter import ALLOW, BLOCK, UrlRule, evaluate_urls

# Target share of tokens for each language in the mix.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.19, "fr": 0.18, "es": 0.13}

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Hostname keywords that indicate gambling, pornography, drugs, advertising or spam.
BLOCKED_HOST_WORDS = (
    "casino",
    "bets",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "ads",
    "spam",
)

SEQUENCE_LENGTH = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1
QUALITY_THRESHOLD = 0.3


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and copies for LANGUAGE_WEIGHTS."""
    docs_df = table(spark, data_dir, "documents")
    rates_df = compute_mixing_rates(
        docs_df, train_language_classifier(spark, data_dir), LANGUAGE_WEIGHTS
    )
    posterior_cols = (
        col("posteriors")[name].alias(f"p_{name}") for name in LANGUAGE_WEIGHTS
    )
    return rates_df.select("doc_id", "n_tokens", *posterior_cols, "rate", "copies")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL_RULES, falling back to host trust and distrust scores."""
    return evaluate_urls(table(spark, data_dir, "pages"), URL_RULES, BLOCKED_HOST_WORDS)


def compute_repeat_removal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal stats for 400-byte repeats and a digest of the remaining text.

    Repeated passages of over 50 words are also counted, as many fall below the byte threshold.
    """
    passage_bytes = expr("aggregate(passages, 0L, (n, p) -> n + p.stop - p.start)")
    return find_repeats(table(spark, data_dir, "documents"), min_words=51).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
        size("passages").cast("long").alias("n_passages"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document chunk a position in a packed sequence of SEQUENCE_LENGTH tokens."""
    return build_packing_plan(table(spark, data_dir, "documents"))


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, failed quality rules and whether it is kept."""
    return evaluate_quality(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
        array_join("objections", ",").alias("objections"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9, and its duplicate group."""
    return embedding_duplicates(table(spark, data_dir, "embeddings"))


def compute_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    docs_df = table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs_df.filter(~held_out))
    return score_texts(docs_df, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tables.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def compute_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(table(spark, data_dir, "documents")).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a ranker trained on four of five label folds."""
    held_out = _in_fold(0, of=5)
    labels_df = table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    docs_df = table(spark, data_dir, "documents")
    return rank_by_labels(
        docs_df, labels_df.filter(~held_out), QUALITY_THRESHOLD
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        col("kept").cast("int").alias("predicted"),
        "strength",
    )


def extract_article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text."""
    extracted_df = extract_main_text(table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_repeated_tokens")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_language_classifier(
    spark: SparkSession, data_dir: str, max_labelled: int = 20_000
) -> DomainClassifier:
    """Train a classifier on the documents in `labels`, whose language is treated as verified.

    At most `max_labelled` ids are sampled and broadcast to avoid shuffling the text.
    """
    docs_df, labels_df = (
        table(spark, data_dir, name) for name in ("documents", "labels")
    )
    sampled_ids_df = sample_by_hash(
        labels_df.select("doc_id").distinct(), ["doc_id"], max_labelled
    )
    verified_df = docs_df.join(broadcast(sampled_ids_df), "doc_id", "semi")
    train_df = verified_df.selectExpr("doc_id", "text", "lang AS domain")
    return train_domain_classifier(train_df, list(LANGUAGE_WEIGHTS), max_labelled)


def build_packing_plan(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed chunks with token id checksums. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = cut_pieces(
        docs_df, tokenizer_path, SEQUENCE_LENGTH, EOD_TOKEN_ID, by_word=True
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether doc_id hashes to `fold`, given `of` folds. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
