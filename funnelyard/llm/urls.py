"""URL filtering by explicit rules, falling back to a learned tree of path templates per host.

The tree is built one path level at a time, for all hosts at once, using only built-in Spark functions.
Numbers are normalized to `#` and long hexadecimal IDs to `*`. Branches of a node that are rare or not significantly
different from their siblings merge into the wildcard `*`. Significant branches merge with siblings that have a similar
rate of unwanted pages, as in `{ads,...}`. Merged branches pool their subtrees. A template's purity is the fraction of
its labelled pages that are unwanted, smoothed towards the rate in the rest of its parent node.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    when,
)

from funnelyard.llm.expressions import ascii_lower, let
from funnelyard.llm.frames import stored
from funnelyard.operators.joins import skew_join

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
COUNT_COLUMNS = ("pages", "labelled", "unwanted")
WILDCARD_BAND = -1

# Keywords that indicate gambling, drug and adult spam.
SPAM_TERMS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)
MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"
MAX_SYMBOL_SHARE = 0.05


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring the template tree.

    A branch is significant if it has at least `min_pages` and its unwanted rate is over `min_z` standard errors from the
    pooled rate. Significant siblings merge if their rates round to the same multiple of 1 / `bands`. `smoothing` is the
    prior's pseudo-count, and a purity of at least `reject_at` blocks. From `max_depth` on, the rest of a path is one segment.
    """

    min_pages: int = 5
    min_z: float = 3.0
    bands: int = 4
    smoothing: float = 5.0
    reject_at: float = 0.7
    max_depth: int = 6


def filter_urls(
    pages: DataFrame,
    unwanted: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add each `url`'s `host`, `path`, longest matching `rule`, `verdict`, `template` and that template's `purity`.

    `unwanted` is a boolean label, null for unlabelled pages. Without labels, only rules can block a page.
    Ties in rule length go to the first rule. A URL that is null or lacks `://` has an empty host and path.
    All rows are returned and counted, including duplicates. Existing columns with the output names are overwritten.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    output_columns = ("host", "path", "rule", "verdict", "template", "purity")
    parsed = pages.select(
        struct("*").dropFields(*output_columns).alias("page"),
        ascii_lower(host).alias("host"),
        path.alias("path"),
        regexp_replace(
            regexp_replace(path, "[0-9A-Fa-f-]{16,}", "*"), "[0-9]+", "#"
        ).alias("shape"),
        unwanted.alias("unwanted"),
    )
    rule = _match_longest_rule(rules)
    template_verdict = when(col("purity") >= settings.reject_at, BLOCK).otherwise(ALLOW)
    classified = skew_join(
        parsed, _learn_url_templates(parsed, settings), ["host", "shape"]
    )
    classified = classified.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], template_verdict)}
    )
    return classified.select("page.*", *output_columns)


def is_likely_spam(html: Column) -> Column:
    """Return a weak spam label: true if the visible text has a spam term or is over 5% symbols, null for null HTML."""

    def has_spam_signals(text: Column) -> Column:
        symbol_count = length(regexp_replace(text, "[^!#$%*|]+", ""))
        return (symbol_count > MAX_SYMBOL_SHARE * length(text)) | text.rlike(
            rf"(?i)\b(?:{'|'.join(SPAM_TERMS)})\b"
        )

    return let(regexp_replace(html, MARKUP_PATTERN, " "), has_spam_signals)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def _learn_url_templates(parsed: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the `template` and `purity` for each `host` and normalized path (`shape`)."""
    shapes = parsed.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count("unwanted").alias("labelled"),
        count_if("unwanted").alias("unwanted"),
    )
    segments = split(substring("shape", 2, length("shape")), "/", settings.max_depth)
    shapes = stored(shapes.withColumn("segments", segments), "shapes")
    global_prior, depth = shapes.agg(
        (F.sum("unwanted") + 1) / (F.sum("labelled") + 2), F.max(size("segments"))
    ).first()
    root_nodes = shapes.groupBy("host").agg(
        _aggregate_node(col("host"), lit(global_prior), settings).alias("node")
    )
    shapes = skew_join(shapes, root_nodes, ["host"])
    for level in range(depth or 0):
        shapes = _descend_one_level(
            stored(shapes.withColumn("segment", get("segments", level)), "shapes"),
            settings,
        )
    purity = col("node.unwanted") / col("node.labelled")
    return stored(
        shapes.select("host", "shape", "node.template", purity.alias("purity")),
        "templates",
    )


def _aggregate_node(template: Column, prior: Column, settings: TreeSettings) -> Column:
    """Return an aggregate expression for a node: its template and label counts, including the prior's pseudo-counts."""
    return struct(
        template.alias("template"),
        (F.sum("labelled") + settings.smoothing).alias("labelled"),
        (F.sum("unwanted") + settings.smoothing * prior).alias("unwanted"),
    )


def _descend_one_level(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Reassign each shape that has a `segment` at this level from its current node to the matching child node."""

    def parent_rate_excluding(unwanted: Column, labelled: Column) -> Column:
        return (col("node.unwanted") - unwanted) / (col("node.labelled") - labelled)

    pages, labelled, unwanted = map(col, COUNT_COLUMNS)
    pooled_rate = col("node.unwanted") / col("node.labelled")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * labelled
        * (1 - labelled / col("node.labelled"))
    )
    is_significant = (pages >= settings.min_pages) & (
        (unwanted - labelled * pooled_rate) ** 2 > settings.min_z**2 * variance
    )
    band = when(
        is_significant, F.round(settings.bands * unwanted / labelled).cast("int")
    ).otherwise(WILDCARD_BAND)
    branches = shapes.dropna(subset="segment").groupBy("node", "segment")
    branches = branches.agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    ).withColumn("band", band)
    branches = stored(branches, "branches")

    segment_pattern = (
        when((count("*") == 1) & (F.sum(pages) >= settings.min_pages), F.min("segment"))
        .when(col("band") == WILDCARD_BAND, "*")
        .otherwise(format_string("{%s,...}", F.min("segment")))
    )
    prior = parent_rate_excluding(F.sum(unwanted), F.sum(labelled))
    child = _aggregate_node(
        concat_ws("/", "node.template", segment_pattern), prior, settings
    ).alias("child")
    child_lookup = skew_join(
        branches, branches.groupBy("node", "band").agg(child), ["node", "band"]
    )
    with_child = skew_join(
        shapes, child_lookup.select("node", "segment", "child"), ["node", "segment"]
    )
    return with_child.withColumn("node", coalesce("child", "node")).drop("child")
