"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, redact PII and mix sources.

Each stage takes a SparkSession, the previous stage's output and the data directory. Empty input produces empty
output, text is never truncated, and extra columns are passed through regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from funnelyard.llm import decontamination, minhash, mixing, pii, toxicity
from funnelyard.llm.frames import stored
from funnelyard.llm.queries import read_table, default_mix_config, read_training_labels
from funnelyard.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null text is treated as empty
    and gets the minimum score.
    """
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity(docs, read_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null and empty texts form a single cluster, and null ids sort last. If rows tie on id, only one is kept.
    """
    return minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the benchmark in `sf_dir`.

    The threshold is inclusive. Null and empty texts are kept, ids are ignored, and duplicate rows are kept or dropped
    together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags, without dropping any documents.

    Null and empty texts are unchanged, duplicate rows are redacted identically, and overlapping spans get one tag.
    """
    return pii.redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into blocks using the default mix config. Read the result ordered by `slot` and `place`.

    A null source counts as a separate source, duplicate rows count as separate documents, and text with no words
    produces no chunks. Existing `slot`, `place`, `epoch`, `first_word` and `taken` columns are overwritten.
    """
    return mixing.build_mixed_blocks(docs, default_mix_config())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and mix its sources for training."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("--out", required=True, help="new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
