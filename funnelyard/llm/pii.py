"""Detect and redact PII with weak supervision, using only built-in Spark functions.

Regex patterns generate candidate spans, and the labelers in `pii_kinds` vote on each one. There are no ground-truth
labels, so expectation-maximization estimates each labeler's reliability from the agreement between votes (Dawid and
Skene, 1979). This gives every candidate a probabilistic label, which is used to train a logistic span classifier.
The classifier also uses the span's shape and neighboring words. It makes the final decision on all candidates except
well-formed email addresses, IP addresses, card numbers and international phone numbers, which always count as PII.

Only the counts per vote pattern and a bounded sample of candidates are collected to the driver.
"""

import json
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    exists,
    floor,
    format_string,
    from_json,
    inline,
    left,
    length,
    lit,
    log2,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from funnelyard.llm.expressions import (
    gaps_between,
    let,
    running_sums,
    span,
    text_slices,
    text_or_empty,
)
from funnelyard.llm.frames import (
    content_hash,
    stored,
    join_by_content_hash,
    replace_doc_text,
)
from funnelyard.llm.logistic import fit_logistic, sigmoid
from funnelyard.llm.pii_kinds import PII_TYPES, lookup_by_pii_type, build_labeler_votes
from funnelyard.operators.ranking import top_k_per_group

PII_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, certain: boolean>>"
CONTEXT_CHARS = 40
FEATURE_CHARS = 16
MAX_EXAMPLES = 20_000
EXAMPLES_PER_VOTE_PATTERN = 200
MAX_FEATURES = 512
EM_STEPS = 50
# Prior on labeler reliability, as pseudo-counts: eight correct votes out of ten.
PRIOR_RIGHT, PRIOR_VOTES = 8, 10
# Clip the estimates so that no labeler is worse than chance or fully trusted, and a span with no votes stays below 0.5.
RELIABILITY_RANGE = (0.7, 0.98)
BASE_RATE_RANGE = (0.35, 0.45)


class LabelModel(NamedTuple):
    """Each labeler's accuracy when it does not abstain, and the fraction of each PII type's candidates that are PII."""

    reliabilities: np.ndarray
    base_rates: np.ndarray

    def chances(self, type_ids: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each candidate is PII, given its PII type index and its votes."""
        log_odds = [np.log(p / (1 - p)) for p in self]
        return sigmoid(votes @ log_odds[0] + log_odds[1][type_ids])


def mark_personal_data(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Add or replace `pii`: the PII spans in `text`, as code point offsets, ordered by type and then by start.

    Each span has its type (`kind`) and a `certain` flag, which is false if it was added by the classifier. The
    classifier is trained on up to `max_examples` candidates. Spans can overlap only if their types differ.
    All rows are returned, including duplicates. Null or empty text has no spans, and only `text` is read.
    """
    candidates = stored(_extract_candidates(docs), "candidates")
    logit = _fit_span_classifier(candidates, max_examples)
    detected = candidates.filter(col("certain") | (logit > 0)).groupBy("key")
    sorted_spans = sort_array(
        collect_set(
            struct("order", struct("kind", "start", "end", "certain").alias("span"))
        )
    )
    return join_by_content_hash(
        docs,
        stored(detected.agg(sorted_spans["span"].alias("pii")), "pii"),
        {"pii": array().cast(PII_SPANS_SCHEMA)},
    )


def redact_personal_data(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Replace each span found by `mark_personal_data` with a tag such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are replaced by the first span's tag only. Texts without spans, including nulls, are unchanged.
    """

    def redact(spans: Column) -> Column:
        # With starts and ends sorted independently, the gap before a span that overlaps an earlier one is negative.
        gaps = gaps_between(
            zip_with(spans["start"], sort_array(spans["end"]), span), length("text")
        )
        tags = zip_with(
            gaps,
            spans,
            lambda gap, pii_span: when(gap["start"] <= gap["end"], pii_span["tag"]),
        )
        return array_join(
            zip_with(
                text_slices(col("text"), gaps), tags, lambda a, b: concat_ws("", a, b)
            ),
            "",
        )

    def add_tag(pii_span: Column) -> Column:
        tag = format_string("[%s]", upper(pii_span["kind"]))
        return struct(
            pii_span["start"].alias("start"),
            pii_span["end"].alias("end"),
            tag.alias("tag"),
        )

    marked = mark_personal_data(
        docs.select(struct("*").alias("doc"), "text"), max_examples
    )
    marked = marked.withColumn("text", col("doc.text"))
    return replace_doc_text(
        marked,
        "doc",
        when(size("pii") > 0, let(sort_array(transform("pii", add_tag)), redact)),
    )


def fit_label_model(
    type_ids: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the label model by expectation-maximization over (PII type index, votes) patterns, weighted by `counts`."""
    model = LabelModel(
        np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES),
        np.full(len(PII_TYPES), BASE_RATE_RANGE[1]),
    )
    for _ in range(EM_STEPS):
        positives = counts * model.chances(type_ids, votes)
        correct_votes = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        reliabilities = (correct_votes + PRIOR_RIGHT) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        base_rates = (np.bincount(type_ids, positives, len(PII_TYPES)) + 1) / (
            np.bincount(type_ids, counts, len(PII_TYPES)) + 2
        )
        model = LabelModel(
            reliabilities.clip(*RELIABILITY_RANGE), base_rates.clip(*BASE_RATE_RANGE)
        )
    return model


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per match of each PII type, with its text's content `key`, its span, `votes` and `features`."""
    text = col("text")
    texts = docs.select(text_or_empty().alias("text")).withColumns(
        {
            "key": content_hash(text),
            "at_sign": text.contains("@"),
            "digit": text.rlike("[0-9]"),
            "anything": text != "",
        }
    )

    def find_matches(name: str) -> Column:
        def with_gaps(matches: Column) -> Column:
            gaps = split(text, PII_TYPES[name].pattern).alias("gaps")
            return when(
                size(matches) > 0,
                struct(lit(name).alias("kind"), matches.alias("matches"), gaps),
            )

        return when(
            col(PII_TYPES[name].has),
            let(regexp_extract_all(text, lit(PII_TYPES[name].pattern), 0), with_gaps),
        )

    def build_candidate(end: Column, i: Column) -> Column:
        match, gaps = col("matches")[i], col("gaps")
        return struct(
            match.alias("match"),
            (end - length(match)).alias("start"),
            end.alias("end"),
            right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
        )

    # Spark does not return match offsets, so derive them from the lengths of the matches and the gaps between them.
    ends = running_sums(
        transform("matches", lambda match, i: length(col("gaps")[i]) + length(match))
    )
    spans = texts.select(
        "key", inline(array_compact(array(*map(find_matches, PII_TYPES))))
    )
    votes = build_labeler_votes()
    spans = spans.select(
        "key", "kind", inline(transform(ends, build_candidate))
    ).withColumns(votes)
    is_certain = col("kind").isin(
        [name for name, pii_type in PII_TYPES.items() if pii_type.certain]
    ) & (col("well_formed") > 0)
    return spans.select(
        "key",
        "kind",
        lookup_by_pii_type(
            {name: lit(type_id) for type_id, name in enumerate(PII_TYPES)}
        ).alias("order"),
        "start",
        "end",
        is_certain.alias("certain"),
        array(*votes).alias("votes"),
        _build_features(votes).alias("features"),
    )


def _build_features(votes: Mapping[str, Column]) -> Column:
    feature_exprs = {
        "kind": lit(""),
        "length": floor(log2(length("match"))),
        "shape": regexp_replace(regexp_replace("match", r"\p{L}+", "a"), "[0-9]+", "9"),
        "first": regexp_extract("match", r"^\p{L}*", 0),
        "last": substring_index("match", " ", -1),
        "word_before": lower(regexp_extract("before", r"(\p{L}++)\P{L}*+\z", 1)),
        "mark_before": regexp_extract("before", r"(\p{Punct}) ?\z", 1),
        "word_after": lower(regexp_extract("after", r"\p{L}+", 0)),
    }
    values = {
        name: left(value.cast("string"), lit(FEATURE_CHARS))
        for name, value in feature_exprs.items()
    }
    span_features = (
        concat_ws(":", "kind", lit(name), value) for name, value in values.items()
    )
    vote_features = (
        when(col(name) != 0, concat_ws(":", lit(name), name)) for name in votes
    )
    return array_compact(array(*span_features, *vote_features))


def _fit_span_classifier(candidates: DataFrame, max_examples: int) -> Column:
    """Train the span classifier and return an expression for the log odds that a candidate is PII."""
    pattern_counts = sorted(candidates.groupBy("order", "votes").count().collect())
    if not pattern_counts:
        return lit(0.0)
    label_model = fit_label_model(*map(np.array, zip(*pattern_counts)))

    # Sample round-robin across vote patterns so that frequent patterns do not crowd out rare ones.
    labeled = candidates.filter(exists("votes", lambda vote: vote != 0)).withColumn(
        "draw", xxhash64("key", "start")
    )
    sample = top_k_per_group(
        labeled, "turn", ["order", "votes"], ["draw"], EXAMPLES_PER_VOTE_PATTERN
    )
    examples = (
        sample.orderBy("turn", "draw", "order")
        .select("order", "votes", "features")
        .take(max_examples)
    )
    feature_rows = defaultdict(list)
    for i, example in enumerate(examples):
        for feature in example.features:
            feature_rows[feature].append(i)
    names = sorted(
        feature_rows,
        key=lambda name: (
            name.partition(":")[0] in PII_TYPES,
            -len(feature_rows[name]),
        ),
    )[:MAX_FEATURES]
    # Scale up vote features so that the ridge penalty shrinks them less than span features, which may be spurious.
    scales = np.array(
        [1.0 if name.partition(":")[0] in PII_TYPES else 4.0 for name in names]
    )
    features = [
        (np.array(feature_rows[name]), np.full(len(feature_rows[name]), scale))
        for name, scale in zip(names, scales)
    ]
    targets = np.array(
        [
            label_model.chances(example.order, np.array(example.votes))
            for example in examples
        ]
    )
    bias, weights = fit_logistic(features, targets, ridge=1.0)
    weight_map = from_json(
        lit(json.dumps(dict(zip(names, (weights * scales).round(6))))),
        "map<string, double>",
    )
    return aggregate(
        "features",
        lit(bias),
        lambda acc, name: acc + coalesce(weight_map[name], lit(0.0)),
    )
