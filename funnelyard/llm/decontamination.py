"""Detect and remove benchmark contamination in training documents using only built-in Spark functions.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased.
An n-gram is `ngram_size` consecutive words of a benchmark item, or the whole item if it is shorter. The n-gram hashes
are broadcast and probed at every position of every document, and each match is verified against the n-gram text.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from funnelyard.llm.expressions import (
    ascii_lower,
    total_span_length,
    gaps_between,
    let,
    merge_spans,
    empty_spans,
    span,
    text_or_empty,
)
from funnelyard.llm.frames import (
    content_hash,
    stored,
    join_by_content_hash,
    replace_doc_text,
)
from funnelyard.operators.frames import union_all

# These patterns give the same word boundaries before and after lowercasing.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WINDOW_WORDS = 13
PREFIX_WORDS = 3
# A document is contaminated when benchmark n-grams cover at least 1 / TOLERANCE of its words.
TOLERANCE = 20
MAX_BROADCAST_BYTES = 2**27
BYTES_PER_ENTRY = 96


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    tolerance: int = TOLERANCE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `hits` (spans of matched word positions), `items`, `n_hit` and `contaminated`.

    `benchmark` must have `item_id` and `text`. `items` lists the ids, sorted as strings, of the benchmark items with
    an n-gram in the document. If the n-grams exceed `max_broadcast_bytes`, they are matched one partition per pass.

    All rows are returned, including duplicates. Null text in either input is treated as empty. An item with a null id
    still produces hits but is omitted from `items`. Existing columns with the same names are overwritten.
    """
    hits_df = _find_hits(
        docs, _build_benchmark_ngrams(benchmark, ngram_size), max_broadcast_bytes
    )
    counted_df = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    )
    marked_df = join_by_content_hash(
        counted_df,
        hits_df,
        {"hits": empty_spans(), "items": array().cast("array<string>")},
    )
    n_hit = total_span_length(col("hits"))
    return marked_df.withColumns(
        {
            "n_hit": n_hit,
            "contaminated": (n_hit > 0) & (tolerance * n_hit >= col("n_words")),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    tolerance: int = TOLERANCE,
) -> DataFrame:
    """Drop the rows that `mark_contamination` flags as contaminated, leaving the other rows and the schema unchanged."""
    marked_df = mark_contamination(
        docs.select(struct("*").alias("doc"), "text"), benchmark, ngram_size, tolerance
    )
    return marked_df.filter(~col("contaminated")).select("doc.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each matched word and its trailing whitespace and punctuation from `text`. No rows are dropped."""

    def drop_matched_words(words: Column) -> Column:
        gaps = gaps_between(col("hits"), size(words))
        return flatten(
            transform(
                gaps,
                lambda gap: F.slice(words, gap["start"] + 1, gap["end"] - gap["start"]),
            )
        )

    clean_words = let(
        regexp_extract_all("text", lit(f"{WORD_PATTERN}{SEPARATOR_PATTERN}*"), 0),
        drop_matched_words,
    )
    clean_text = concat(
        regexp_extract("text", f"^{SEPARATOR_PATTERN}*", 0), array_join(clean_words, "")
    )
    marked_df = mark_contamination(
        docs.select(struct("*").alias("doc"), "text"), benchmark, ngram_size
    )
    return replace_doc_text(marked_df, "doc", when(col("n_hit") > 0, clean_text))


def _extract_words() -> Column:
    return regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0)


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct n-gram as a space-separated `phrase`, with its `width` in words and its source `items`."""
    items_df = benchmark.select(
        col("item_id").cast("string").alias("item"), _extract_words().alias("words")
    )
    items_df = items_df.withColumn(
        "width", least(size("words"), lit(ngram_size))
    ).filter(col("width") > 0)
    ngrams_df = items_df.withColumn(
        "at", explode(sequence(lit(0), size("words") - col("width")))
    )
    item_ids = sort_array(collect_set("item")).alias("items")
    return stored(
        ngrams_df.groupBy(_ngram_at_position().alias("phrase"), "width").agg(item_ids),
        "windows",
    )


def _ngram_at_position() -> Column:
    return array_join(F.slice("words", col("at") + 1, col("width")), " ")


def _find_hits(
    docs: DataFrame, ngrams_df: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return `hits` and `items` for each text with at least one match, keyed by its content hash in `key`."""
    item_bytes = octet_length(array_join("items", "")) + 16 * size("items")
    entry_bytes = octet_length("phrase") + item_bytes + BYTES_PER_ENTRY
    total_bytes, min_width = ngrams_df.agg(F.sum(entry_bytes), F.min("width")).first()
    n_passes = math.ceil((total_bytes or 1) / max_broadcast_bytes)
    prefix_words = min(min_width or 1, PREFIX_WORDS)
    partitions = (
        ngrams_df.filter(pmod(F.hash("phrase"), n_passes) == i) for i in range(n_passes)
    )
    matches_df = union_all(
        stored(_find_ngram_occurrences(docs, part_df, prefix_words), "occurrences")
        for part_df in partitions
    )
    hits = merge_spans(collect_set(span(col("at"), col("at") + col("width"))))
    item_ids = sort_array(array_distinct(flatten(collect_set("items"))))
    return stored(
        matches_df.groupBy("key").agg(hits.alias("hits"), item_ids.alias("items")),
        "hits",
    )


def _find_ngram_occurrences(
    docs: DataFrame, ngrams_df: DataFrame, prefix_words: int
) -> DataFrame:
    """Return every word position (`at`) where a benchmark n-gram occurs, without shuffling the documents."""

    def hash_prefix(words: Column, position: Column) -> Column:
        return xxhash64(
            *(get(words, position + offset) for offset in range(prefix_words))
        ).alias("lead")

    # Prefilter on the n-gram prefix to find which widths need hashing at each position. Most positions need none.
    prefixes_df = ngrams_df.select(
        hash_prefix(split("phrase", " "), lit(0)), "width"
    ).distinct()
    hashes_df = ngrams_df.select(
        xxhash64("phrase").alias("hash"), col("phrase").alias("window"), "items"
    )
    return (
        docs.select(
            content_hash(text_or_empty()).alias("key"), _extract_words().alias("words")
        )
        .withColumn("at", explode(sequence(lit(0), size("words"))))
        .withColumn("lead", hash_prefix(col("words"), col("at")))
        .join(broadcast(prefixes_df), "lead")
        .filter(col("at") + col("width") <= size("words"))
        .select("key", "at", "width", _ngram_at_position().alias("phrase"))
        .join(broadcast(hashes_df), xxhash64("phrase") == col("hash"))
        .filter(col("phrase") == col("window"))
        .select("key", "at", "width", "items")
    )
