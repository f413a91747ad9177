"""Mix sources to target weights with a low-discrepancy schedule, using only built-in Spark functions.

Each source's documents are shuffled, concatenated once per epoch, and split into blocks with a fixed word count until
the source's target is reached. The unit interval is divided among the sources in proportion to their block counts, and
slot i of the schedule is assigned to the source whose range contains the i-th van der Corput point. Every prefix of
that sequence covers the interval evenly, so any window of the schedule approximates the target mix and the full
schedule matches it exactly. Each source's slots are ranked and joined to its blocks in shuffled order. No source is
ever sorted or summed in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from funnelyard.functions.draws import DEFAULT_SEED, seeded_hash
from funnelyard.llm.expressions import let, text_or_empty
from funnelyard.llm.frames import stored, replace_doc_text
from funnelyard.operators.joins import skew_join
from funnelyard.operators.ranking import running_total
from funnelyard.operators.timeline import (
    PrecedingSum,
    find_timeline_hot_keys,
    scan_timeline,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_AND_WHITESPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"
# Running totals over shuffled documents use two levels: 2**16 ranges of the 64-bit hash, rolled up into 2**8 ranges.
DRAW_BLOCK_BITS = (48, 8)
# A prime larger than any block count, so multiplying by it modulo the count permutes the blocks.
BLOCK_STRIDE = 618_033_988_749_894_811


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings.

    `weight` is an expression over `source`, `source_size` (in words) and `source_rank` (zero-based, in code point
    order with nulls last). `share` is the size of the mix as a fraction of all words. No source is used more than
    `max_epochs` times; any shortfall is redistributed among the other sources by weight. A null or negative weight
    is treated as 0.
    """

    weight: Column
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    seed: int = DEFAULT_SEED


def compute_mix_usage(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `size` in words, its source's `source_size` and `target`, and the words `taken`.

    The words taken from a source sum to its rounded target. Null text has no words, and a null source is treated as
    a separate source. Duplicate rows count as separate documents, and ids may be null. Other columns and row order
    do not affect the result.
    """
    rows = _with_word_counts(docs, struct("doc_id"))
    targets = _compute_source_targets(rows, config)
    usage = (
        _assign_segments(rows, targets, config)
        .groupBy("row")
        .agg(F.sum("taken").alias("taken"))
    )
    return (
        skew_join(rows, targets, ["origin"])
        .join(usage, "row", "left")
        .select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        )
    )


def build_mixed_blocks(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix that `compute_mix_usage` summarizes, with one row per document segment in a block.

    Each segment has its `epoch` and its document's columns, with `text` sliced to `taken` words from `first_word`.
    For training, read blocks in ascending `slot` order and their segments in ascending `place` order. Slot numbers
    may have gaps. Input columns with the same names as the five new ones are replaced.
    """
    segment_cols = ("slot", "place", "epoch", "first_word", "taken")
    rows = _with_word_counts(docs.drop(*segment_cols), struct("*"))
    segments = _assign_segments(rows, _compute_source_targets(rows, config), config)
    segments = segments.groupBy("row").agg(
        collect_list(struct(*segment_cols)).alias("cuts")
    )

    def slice_segment(words: Column, segment: Column) -> Column:
        text = array_join(
            F.slice(words, segment["first_word"] + 1, segment["taken"]), ""
        )
        return struct(
            segment.alias("piece"),
            when(segment["taken"] < col("size"), text).alias("part"),
        )

    doc_words = when(
        array_min("cuts.taken") < col("size"),
        regexp_extract_all("doc.text", lit(WORD_AND_WHITESPACE_PATTERN), 0),
    )
    slices = let(
        doc_words,
        lambda words: transform("cuts", lambda segment: slice_segment(words, segment)),
    )
    segment_rows = rows.join(segments, "row").select("doc", inline(slices))
    return replace_doc_text(
        segment_rows.select(struct("doc.*", "piece.*").alias("doc"), "part"),
        "doc",
        col("part"),
    )


def _with_word_counts(docs: DataFrame, payload: Column) -> DataFrame:
    """Add row ids and word counts. The source is wrapped in the struct `origin` to make it a null-safe join key."""
    rows = docs.select(
        monotonically_increasing_id().alias("row"),
        struct("source").alias("origin"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        xxhash64("doc_id", "text").alias("identity"),
        payload.alias("doc"),
    )
    return stored(rows, "sized")


def _compute_source_targets(rows: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's `target`, rounded target (`quota`), block count (`blocks`) and offset (`blocks_before`)."""
    sources = rows.groupBy("origin").agg(
        F.sum("size").alias("source_size"), lit(0).alias("corpus")
    )
    sources = stored(sources.withColumn("source", col("origin.source")), "sources")
    hot_keys = find_timeline_hot_keys(sources, ["corpus"])

    def with_preceding_sums(
        df: DataFrame, order_by: list[str], **values: Column
    ) -> DataFrame:
        sums = {name: PrecedingSum(value) for name, value in values.items()}
        return scan_timeline(df, ["corpus"], order_by, hot_keys, **sums)

    sources = sources.withColumn("unnamed", col("source").isNull())
    sources = with_preceding_sums(sources, ["unnamed", "source"], source_rank=lit(1))
    sources = stored(
        sources.withColumn("weight", greatest(config.weight.cast("double"), lit(0.0))),
        "sources",
    )
    weight = col("weight")
    capacity = col("source_size") * config.max_epochs
    word_budget, total_weight = map(
        lit, sources.agg(config.share * F.sum("source_size"), F.sum(weight)).first()
    )

    # Water-filling: sources are exhausted in this order. Assuming that all sources before a given one are exhausted
    # never overestimates the words per unit of weight, and is exact for one of them, so take the maximum.
    active = sources.filter(weight > 0).withColumn("lasts", capacity / weight)
    active = with_preceding_sums(
        active, ["lasts", "source_rank"], dry_words=capacity, dry_weight=weight
    )
    words_per_weight = active.agg(
        F.max(
            try_divide(word_budget - col("dry_words"), total_weight - col("dry_weight"))
        )
    ).first()[0]
    targets = (
        sources.withColumn(
            "target", least(capacity, weight * (words_per_weight or 0.0))
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", ceil(col("quota") / config.block_words))
    )
    return stored(
        with_preceding_sums(targets, ["source_rank"], blocks_before=col("blocks")),
        "targets",
    )


def _schedule_blocks(targets: DataFrame, seed: int) -> DataFrame:
    """Assign a schedule `slot` to each `block` of each source."""
    total_blocks = targets.agg(F.sum("blocks")).first()[0] or 0
    bits = max((total_blocks - 1).bit_length(), 2)
    # The i-th van der Corput point, scaled by 2**bits, is i with its bits reversed.
    point = conv(reverse(lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    slots = targets.sparkSession.range(2**bits).select(
        col("id").alias("slot"), point.alias("point")
    )
    first_block = col("blocks_before")
    last_block = col("blocks_before") + col("blocks") - 1
    bins = sequence(
        shiftright(first_block, bits // 2), shiftright(last_block, bits // 2)
    )
    source_ranges = targets.filter(col("blocks") > 0).withColumn("cell", explode(bins))
    in_range = (shiftright("point", bits // 2) == col("cell")) & col("point").between(
        first_block, last_block
    )
    assigned = slots.join(source_ranges, in_range)
    assigned = assigned.select("slot", "source_rank", "blocks")
    ranked = running_total(assigned, lit(1), col("slot"), ["source_rank"], [bits // 2])
    shuffled = col("running_total").cast("decimal(18, 0)") * BLOCK_STRIDE + seeded_hash(
        seed, "blocks", "source_rank"
    )
    return ranked.select(
        "source_rank", pmod(shuffled, col("blocks")).cast("long").alias("block"), "slot"
    )


def _assign_segments(
    rows: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Split each sampled `row` into word ranges and assign each range its position in the schedule."""
    eligible = skew_join(
        rows.filter(col("size") > 0),
        targets.filter(col("quota") > 0),
        ["origin"],
        "inner",
    )
    eligible = eligible.withColumn(
        "epoch", explode(sequence(lit(0), expr("(quota - 1) div source_size")))
    )
    eligible = eligible.select(
        "row", "size", "identity", "source_rank", "source_size", "quota", "epoch"
    )
    sort_key = seeded_hash(config.seed, "documents", "identity", "epoch")
    packed = running_total(
        eligible, col("size"), sort_key, ["source_rank", "epoch"], DRAW_BLOCK_BITS
    )
    packed = packed.withColumn(
        "start", col("epoch") * col("source_size") + col("running_total") - col("size")
    )
    packed = packed.withColumn(
        "end", least(col("start") + col("size"), "quota")
    ).filter(col("start") < col("end"))
    block_size = config.block_words
    segments = packed.withColumn(
        "block",
        explode(expr(f"sequence(start div {block_size}, (end - 1) div {block_size})")),
    )
    start = greatest("start", col("block") * block_size)
    end = least("end", (col("block") + 1) * block_size)
    return segments.join(
        _schedule_blocks(targets, config.seed), ["source_rank", "block"]
    ).select(
        "row",
        "slot",
        (start % block_size).alias("place"),
        "epoch",
        (start - col("start")).alias("first_word"),
        (end - start).alias("taken"),
    )
