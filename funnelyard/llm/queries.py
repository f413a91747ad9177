"""Queries that run the corpus operators on full tables in a data directory, with one result or digest row per input row."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    octet_length,
    sha2,
    size,
    transform,
)

from funnelyard.llm import (
    decontamination,
    embeddings,
    likelihood,
    minhash,
    mixing,
    pii,
    repeats,
    toxicity,
    urls,
)
from funnelyard.llm.expressions import total_span_length, in_fold, text_or_empty
from funnelyard.llm.lattice import read_vocabulary

# With N folds, one in N documents is held out of training for model evaluation.
TOXICITY_FOLDS = 5
LIKELIHOOD_FOLDS = 10
VOCABULARY_FILE = "piece_bpe_32k.model"
URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(TOXICITY_FOLDS))


def default_mix_config() -> mixing.MixConfig:
    """Return a config for a corpus-sized mix, with source weights cycling through 1, 2, 3 in name order."""
    return mixing.MixConfig(weight=col("source_rank") % 3 + 1)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words, the items it matches, and whether it is contaminated."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every 200-byte passage that occurs more than once."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_span_length(col("repeats")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's `certain` PII spans by type, and list all its spans, including the classifier's."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def count_spans(pii_type: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    certain_spans = F.filter("pii", lambda span: span["certain"])
    return pii.mark_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that share a label and are connected by a cosine similarity of at least 0.98."""
    return embeddings.link_embeddings(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document."""
    return mixing.compute_mix_usage(
        read_table(spark, data_dir, "documents"), default_mix_config()
    )


def document_likelihood(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Compute each document's log probability under the subword model. The default vocabulary is in TOKENIZER_DIR."""
    vocabulary = read_vocabulary(
        vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return likelihood.score_likelihood(
        read_table(spark, data_dir, "documents"), vocabulary, in_fold(LIKELIHOOD_FOLDS)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, read_training_labels(spark, data_dir))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id",
        in_fold(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page using the URL rules, falling back to spam signals from pages with similar URLs."""
    verdicts = urls.filter_urls(
        read_table(spark, data_dir, "pages"),
        urls.is_likely_spam(col("html")),
        URL_RULES,
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a weighted Jaccard threshold of 0.8 on five-word shingles."""
    return minhash.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
