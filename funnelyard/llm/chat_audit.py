"""Compute round-trip digests of formatted conversations to verify that formatting is lossless."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from funnelyard.llm import chat
from funnelyard.llm.frames import stored
from funnelyard.operators.joins import skew_join

COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
TEXT_COLUMNS = ("turns", "loss")


def compute_chat_digests(messages_df: DataFrame) -> DataFrame:
    """Format each conversation and return the sizes and SHA-256 digests of its parsed messages and loss text.

    Each message is hashed as its role (empty if null) and its text, each followed by a newline.
    The few multipart conversations are hashed incrementally, so none has to be held in memory in full.
    """
    keyed_df = messages_df.select(
        struct("conv_id").alias("key"), "conv_id", "turn", "role", "text"
    )
    part_counts_df = (
        keyed_df.select("key", chat.part_number()).distinct().groupBy("key").count()
    )
    multipart_keys_df = stored(part_counts_df.filter(col("count") > 1), "conversations")
    hash_exprs = {name: sha2(name, 256) for name in TEXT_COLUMNS}
    if multipart_keys_df.isEmpty():
        digests_df = _round_trip_messages(keyed_df).withColumns(hash_exprs)
    else:
        single_part_df, multipart_df = (
            _round_trip_messages(skew_join(keyed_df, multipart_keys_df, ["key"], how))
            for how in ("left_anti", "left_semi")
        )
        sorted_df = multipart_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", asc_nulls_last("part")
        )
        digests_df = single_part_df.withColumns(hash_exprs).union(
            sorted_df.mapInArrow(_hash_parts, multipart_df.schema)
        )
    return digests_df.drop("part").withColumnsRenamed(
        {name: f"{name}_sha256" for name in TEXT_COLUMNS}
    )


def _round_trip_messages(messages_df: DataFrame) -> DataFrame:
    formatted = col("formatted")
    parts_df = chat.format_conversations(messages_df).withColumns(
        {
            "messages": chat.parse_messages(formatted),
            "loss": chat.extract_loss_text(formatted, col("loss_spans")),
        }
    )
    lines = transform(
        "messages",
        lambda msg: concat_ws("", msg["role"], lit("\n"), msg["text"], lit("\n")),
    )
    return parts_df.select(
        "conv_id",
        "part",
        size("messages").cast("long").alias("n_turns"),
        array_join(lines, "").alias("turns"),
        length("loss").cast("long").alias("loss_chars"),
        "loss",
        length(formatted).cast("long").alias("formatted_chars"),
    )


def _hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part | {"schema": batch.schema}
        for batch in batches
        for part in batch.to_pylist()
    )
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        totals, hashers = dict.fromkeys(COUNT_COLUMNS, 0), {
            name: sha256() for name in TEXT_COLUMNS
        }
        for part in conv_parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        row = {
            "conv_id": conv_id,
            **totals,
            **{name: hasher.hexdigest() for name, hasher in hashers.items()},
        }
        yield pa.RecordBatch.from_pylist([row], part["schema"])
