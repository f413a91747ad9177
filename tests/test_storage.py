from functools import partial
from itertools import product
from types import SimpleNamespace

import pytest

from funnelyard import schemas
from funnelyard.errors import FunnelyardError
from funnelyard.jobs import exports
from funnelyard.operators.frames import add_up
from funnelyard.registry import discover_queries
from funnelyard.sources import merge_table
from funnelyard.sources.batch_log import BatchLog
from funnelyard.sources.files import read_csv, read_jsonl, write_csv, write_jsonl
from funnelyard.sources.merge_table import MergeTable
from funnelyard.workspace import (
    CHECKPOINT_DIR_KEY,
    configured,
    materialize,
    get_shared_folder,
)
from tests.support import sort_rows, collect_sorted_rows


@pytest.mark.parametrize("write", [write_csv, write_jsonl])
def test_special_characters_round_trip(table, tmp_path, write):
    # Synthetic data: every pair and triple of the characters that text formats treat specially.
    tokens = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "N",
        "😀",
    ]
    texts = [
        None,
        "x" * 20_000,
        *sorted({"".join(triple) for triple in product(tokens, repeat=3)}),
    ]
    rows = (
        [(text, -0.0, None, text) for text in texts]
        + [(None,) * 4] * 2
        + [("", 1e21, True, None)]
    )
    written_df = write(
        table(rows, "first string, amount double, flag boolean, last string"),
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(written_df) == sort_rows(rows)


def test_exports_write_headers_and_explicit_nulls_and_overwrite_previous_output(
    dataset, tmp_path
):
    out_dir = tmp_path / "out"
    exports.export_sources(
        dataset(customers=[("old", "New", True)]).source_tables(), str(out_dir)
    )
    data = dataset(
        customers=[("C1", "", None)],
        campaign_events=[("C1", None, True, None, None, None)],
    )
    exports.export_sources(data.source_tables(), str(out_dir))

    def read_export(name):
        return "".join(
            part_file.read_text() for part_file in (out_dir / name).glob("part-*")
        )

    assert (
        read_export("customers")
        == 'customer_id,customer_segment,loyalty_member\nC1,"",\n'
    )
    assert read_export("campaigns") == ",".join(schemas.CAMPAIGNS.names) + "\n"
    assert read_export("campaign_events").startswith(
        '{"customer_id":"C1","campaign_id":null,"sent":true,"opened":null'
    )


@pytest.mark.parametrize(
    "write, read", [(write_csv, read_csv), (write_jsonl, read_jsonl)]
)
def test_infers_schema_when_none_is_given(spark, table, tmp_path, write, read):
    df = table(
        [(1.5, True, "a"), (None, None, None)],
        "amount double, flag boolean, label string",
    )
    write(df, str(tmp_path / "out"))
    inferred_df = read(spark, str(tmp_path / "out"))
    assert (inferred_df.dtypes, collect_sorted_rows(inferred_df)) == (
        df.dtypes,
        collect_sorted_rows(df),
    )


def test_read_csv_rejects_header_that_does_not_match_schema(spark, table, tmp_path):
    write_csv(
        table([("a", "b", True)], "x string, y string, z boolean"),
        str(tmp_path / "out"),
        single_file=True,
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path / "out"), schemas.CUSTOMERS).collect()


def test_overwrite_removes_stale_monthly_partitions(spark, dataset, tmp_path):
    def write_transactions(*dates):
        data = dataset(
            campaign_transactions=[
                ("T", "C", "K", date, 1.0, 0.0, "Completed", 1.0) for date in dates
            ]
        )
        exports.write_monthly_partitions(data.transactions, str(tmp_path / "months"))

    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_transactions("2025-01-31")
        write_transactions("2026-3-2", "tbd")
    partition_dirs = {
        path.name for path in (tmp_path / "months").iterdir() if path.is_dir()
    }
    assert partition_dirs == {"transaction_month=2026-03", "transaction_month=undated"}


@pytest.mark.parametrize(
    "name",
    [
        "approx_reach",
        "build_send_list",
        "campaign_recommendations",
        "customer_clusters",
        "customer_segment_history",
        "retargeting_list",
        "store_transactions_by_month",
        "transaction_drill_through",
    ],
)
def test_overwrite_preserves_unrelated_files_in_output_dir(
    spark, empty_dir, tmp_path, name
):
    (tmp_path / "notes.txt").write_text("kept")
    discover_queries()[name](spark, empty_dir, str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_merge_table_skips_replays_ignores_partial_batches_and_compacts(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge_table, "MAX_PARTS", 2)
    schema = "key string, total bigint"
    totals_table = MergeTable(
        spark, str(tmp_path), schema, partial(add_up, keys=["key"])
    )
    assert collect_sorted_rows(totals_table.read()) == []
    for batch_id in (0, 1, 1, 3, 0, 4, 5):
        totals_table.merge(
            table([(None, 1), (None, 10), (f"k{batch_id}", 5)], schema), batch_id
        )
    expected_rows = [(None, 55), ("k0", 5), ("k1", 5), ("k3", 5), ("k4", 5), ("k5", 5)]
    assert collect_sorted_rows(totals_table.read()) == expected_rows
    part_dirs = {path.split("/")[-2] for path in totals_table.read().inputFiles()}
    assert part_dirs == {"0000000000-0000000003", "0000000004-0000000005"}

    with pytest.raises(Exception, match="stopped"):
        totals_table.merge(
            spark.range(9).selectExpr(
                "string(id) AS key", "if(id < 8, id, raise_error('stopped')) AS total"
            ),
            6,
        )
    assert (totals_table.next_batch(), collect_sorted_rows(totals_table.read())) == (
        6,
        expected_rows,
    )


def test_batch_log_stores_replayed_batch_once(spark, table, tmp_path):
    log = BatchLog(spark, str(tmp_path), "number int")
    for batch_id in (2, 10, 10):
        log.write(table([(batch_id,)], "number int"), batch_id)
    assert collect_sorted_rows(log.read()) == [(2,), (10,)]
    assert [collect_sorted_rows(log.read_last(before)) for before in (2, 10, 11)] == [
        [],
        [(2,)],
        [(10,)],
    ]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_shared_folder_must_be_configured_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(make_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///scratch"}))
        == "hdfs:///scratch"
    )
    with pytest.raises(FunnelyardError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(make_cluster_session({}))
