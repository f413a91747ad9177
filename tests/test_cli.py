import pytest

from funnelyard.cli import main
from funnelyard.registry import discover_queries, get_query_options
from funnelyard.session import DEFAULT_CONFIG, build_session
from funnelyard.workspace import configured
from tests.support import parse_query_docs, collect_sorted_rows


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_docs_match_query_docstrings_and_options():
    expected = {
        name: [query.__doc__, ", ".join(get_query_options(query))]
        for name, query in discover_queries().items()
    }
    assert {name: cells[:2] for name, cells in parse_query_docs().items()} == expected


@pytest.mark.parametrize(
    "command, output",
    [
        (["run", "kpi_summary", "--format", "csv"], "result"),
        (["run", "ingest_event_lines"], "stored/quarantine"),
        (
            ["dashboard", "--channel", "Email", "--channel", "SMS", "--segment", "New"],
            "target_performance.csv",
        ),
        (["export"], "campaign_events"),
        (["merge", "customers", "--compact"], "customers/0000000000-0000000003"),
    ],
)
def test_commands_write_their_outputs(spark, small_dir, tmp_path, command, output):
    assert main([*command, "--data", small_dir, "--out", str(tmp_path)]) == 0
    assert (tmp_path / output / "_SUCCESS").exists()


def test_prepare_tables_fails_on_dirty_data_and_reports_failed_checks(
    spark, small_dir, tmp_path, capsys
):
    assert main(["prepare-tables", "--data", small_dir, "--out", str(tmp_path)]) == 1
    assert "event_pair_unique" in capsys.readouterr().err
    assert not any(tmp_path.iterdir())


def test_run_applies_query_options_and_rejects_unknown_options(
    spark, small_dir, tmp_path, capsys
):
    command = ["run", "slice_performance", "--data", small_dir, "--out", str(tmp_path)]
    assert main([*command, "--set", 'channels=["Push"]', "--set", "segments=null"]) == 0
    assert set(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result"), "channel")
    ) == {("Push",)}
    assert main([*command, "--set", "top=3"]) == 1
    assert "no option top; it has channels, segments" in capsys.readouterr().err


def test_cluster_config_overrides_session_defaults(spark):
    config_key = "spark.sql.files.openCostInBytes"
    assert spark.conf.get(config_key) == DEFAULT_CONFIG[config_key]
    with configured(spark, {config_key: "8m"}):
        assert build_session().conf.get(config_key) == "8m"
