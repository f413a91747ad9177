import pyarrow.parquet as pq
import pytest

from funnelyard import schemas
from funnelyard.jobs import erasure, queries
from tests.support import collect_sorted_rows, read_source_rows


def get_erased_ids(data_dir):
    updates = sorted(
        read_source_rows(data_dir, "customer_updates"),
        key=lambda update: (update[5], update[0]),
    )
    return {
        key
        for key, change_type in {update[1]: update[2] for update in updates}.items()
        if change_type == "delete"
    }


def compute_expected_totals(data_dir):
    erased_ids = get_erased_ids(data_dir)
    for table_name in sorted(erasure.TABLES):
        rows = read_source_rows(data_dir, table_name)
        customer_ids = [
            row[schemas.TABLES[table_name].names.index("customer_id")] for row in rows
        ]
        affected_count = sum(key in erased_ids for key in customer_ids)
        revenue = (
            sum(round((row[-1] or 0) * 100) for row in rows) / 100
            if table_name == "campaign_transactions"
            else None
        )
        remaining_count = len(customer_ids) - affected_count * (
            table_name in erasure.PERSONAL_DATA_TABLES
        )
        yield table_name, remaining_count, affected_count, len(
            set(customer_ids) - {None, *erased_ids}
        ), revenue


@pytest.mark.parametrize(
    "stop_at",
    ["touch_log/b", "touch_log/a"],
    ids=["before the switch", "after the switch"],
)
def test_rerun_after_interruption_removes_erased_ids_from_all_files(
    spark, awkward_dir, tmp_path, monkeypatch, stop_at
):
    original_write = erasure.write_parquet

    def write_or_interrupt(df, path):
        if path.endswith(stop_at) and (tmp_path / "touch_log/_CURRENT").exists():
            raise InterruptedError
        return original_write(df, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "write_parquet", write_or_interrupt)
        queries.erase_deleted_customers(spark, awkward_dir, str(tmp_path))
    totals_df = queries.erase_deleted_customers(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_rows(totals_df) == list(compute_expected_totals(awkward_dir))
    remaining_ids = {
        key
        for part_file in tmp_path.rglob("part-*")
        for key in pq.read_table(part_file)["customer_id"].to_pylist()
    }
    assert get_erased_ids(awkward_dir) and remaining_ids.isdisjoint(
        get_erased_ids(awkward_dir)
    )
