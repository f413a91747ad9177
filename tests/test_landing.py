"""Test the landing file readers. The malformed file contents are synthetic test data."""

import csv
import io
import json
import re
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from funnelyard import schemas
from funnelyard.errors import FunnelyardError
from funnelyard.sources import queries, steps
from funnelyard.sources.inference import infer_schemas
from funnelyard.sources.landing import FileArchive, LandingFolder
from funnelyard.sources.restore import restore_files
from funnelyard.workspace import configured
from tests.support import at, day, sort_rows, collect_sorted_rows, read_source_rows
from tests.workbooks import RawCell, build_workbook

CUSTOMERS_HEADER = ",".join(schemas.CUSTOMERS.names)
TRANSACTIONS_HEADER = ",".join(schemas.TRANSACTIONS.names)
CAMPAIGN_COLUMNS = schemas.CAMPAIGNS.names


def as_bytes(content):
    return content.encode() if isinstance(content, str) else content


@pytest.fixture
def archive(table):
    def make_archive(files):
        rows = [
            (path, path.split("/")[0], at("2026-01-01"), as_bytes(content))
            for path, content in files.items()
        ]
        return FileArchive(table(rows, schemas.RAW_FILES))

    return make_archive


@pytest.fixture
def folder(spark, tmp_path):
    def make_landing_folder(files):
        for path, content in files.items():
            (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / path).write_bytes(as_bytes(content))
        return LandingFolder(spark, str(tmp_path))

    return make_landing_folder


@pytest.fixture(params=["archive", "folder"])
def deliver(request):
    """Return a factory that builds a FileArchive or LandingFolder from a mapping of path to content."""
    return request.getfixturevalue(request.param)


def test_customer_csv_preserves_text_across_quoting_and_line_endings(deliver):
    long_field = 'x""' * 5_000
    landing = deliver(
        {
            "customers/a.csv": f'\ufeff{CUSTOMERS_HEADER}\r\n"C1"," a,""b"" ",True\r\n\r\nC1,ü\\,fALSE',
            "customers/b c+ü.csv": f'"customer_id",customer_segment,loyalty_member\n,"",\n#3,"two\nlines",TRUE\n',
            "customers/long.csv": f'{CUSTOMERS_HEADER}\nC4,"{long_field}",\n',
            "customers/only_header.csv": CUSTOMERS_HEADER,
        }
    )
    assert collect_sorted_rows(landing.customers()) == [
        ("customers/a.csv", "C1", ' a,"b" ', True),
        ("customers/a.csv", "C1", "ü\\", False),
        ("customers/b c+ü.csv", None, None, None),
        ("customers/b c+ü.csv", "#3", "two\nlines", True),
        ("customers/long.csv", "C4", 'x"' * 5_000, None),
    ]


def test_multiline_csv_supports_mixed_line_endings(deliver):
    landing = deliver(
        {
            "customers/a.csv": f'\n{CUSTOMERS_HEADER}\r\nC1,"a\r\nb",True\n  \nC2,New,False\r\n'
        }
    )
    assert collect_sorted_rows(landing.customers().drop("file_path")) == [
        ("C1", "a\r\nb", True),
        ("C2", "New", False),
    ]


def test_large_csv_is_split_into_partitions_alongside_multiline_file(spark, folder):
    records = "".join(
        f'C{i},"a,""b""",True' + ("\n", "\r\n")[i % 2] for i in range(2_000)
    )
    files = {
        "customers/large.csv": f"\ufeff{CUSTOMERS_HEADER}\n{records}",
        "customers/a b.csv": f'{CUSTOMERS_HEADER}\nD,"a\nb",',
    }
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        customers_df = folder(files).customers()
        assert (
            len(set(collect_sorted_rows(customers_df.select(spark_partition_id())))) > 5
        )
        expected = sorted((f"C{n}", 'a,"b"', True) for n in range(2_000))
        assert collect_sorted_rows(customers_df.drop("file_path")) == [
            *expected,
            ("D", "a\nb", None),
        ]


def test_rejects_hidden_data_file_that_spark_would_skip(folder):
    assert (
        folder({"customers/a.csv": CUSTOMERS_HEADER, "customers/_SUCCESS": ""})
        .customers()
        .count()
        == 0
    )
    with pytest.raises(FunnelyardError, match="day/_b.csv"):
        folder({"customers/day/_b.csv": CUSTOMERS_HEADER}).customers()


@pytest.mark.parametrize(
    "header",
    [
        "customer_id,loyalty_member",
        f"{CUSTOMERS_HEADER},Customer_ID",
        f"{CUSTOMERS_HEADER},",
    ],
)
def test_by_name_rejects_missing_duplicate_or_unnamed_columns(folder, header):
    with pytest.raises(FunnelyardError, match="bad.csv"):
        replace(folder({"customers/bad.csv": header}), by_name=True).customers()


def test_reads_dataset_from_single_file_and_nested_directories(folder):
    paths = ["customers.csv", "customers/day=1/customers/a.csv"]
    landing = folder(
        dict.fromkeys(
            [*paths, "customers.csv.bak"], f"{CUSTOMERS_HEADER}\nC1,New,True\n"
        )
    )
    assert collect_sorted_rows(landing.customers()) == [
        (path, "C1", "New", True) for path in paths
    ]


@pytest.mark.parametrize(
    "content",
    [
        "customer_id,loyalty_member,customer_segment\nC1,True,True",
        "customer_id,segment,loyalty_member\n",
        f"{CUSTOMERS_HEADER}\nC1,New",
        f"{CUSTOMERS_HEADER}\nC1,New,True,",
        f"{CUSTOMERS_HEADER}\nC1,New,yes",
        f"{CUSTOMERS_HEADER}\nC1,New, True",
        f'{CUSTOMERS_HEADER}\nC1,"New,True',
        f'{CUSTOMERS_HEADER}\nC1,"N"ew",True',
    ],
)
def test_malformed_customer_file_raises_with_file_name_even_on_count(deliver, content):
    with pytest.raises(Exception, match="bad.csv"):
        deliver({"customers/bad.csv": content}).customers().count()


def test_transaction_with_invalid_date_is_kept_with_null_date(deliver):
    lines = [
        TRANSACTIONS_HEADER,
        "T1,C1,K1,2026-3-2,10.5,0,Refunded,-10.5",
        "T2,,,2026-03-02 10:00,1e2,,,.5",
    ]
    assert collect_sorted_rows(
        deliver({"transactions/a.csv": "\n".join(lines)})
        .transactions()
        .drop("file_path")
    ) == [
        ("T1", "C1", "K1", day("2026-03-02"), 10.5, 0, "Refunded", -10.5),
        ("T2", None, None, None, 100, None, None, 0.5),
    ]


@pytest.mark.parametrize("amount", ["ten", '"1,5"', "NaN", "1d"])
def test_non_numeric_amount_fails_load(archive, amount):
    with pytest.raises(Exception, match="wrong type in transactions/bad.csv"):
        archive(
            {"transactions/bad.csv": f"{TRANSACTIONS_HEADER}\nT1,,,,{amount},,,"}
        ).transactions().count()


def test_event_fields_may_be_missing_reordered_escaped_or_extra(deliver):
    lines = [
        '\ufeff{"customer_id":"C1","campaign_id":"","sent":true,"opened":null,"converted":true}',
        " ",
        ' {"clicked": false, "trace": {"sent": 1}, "campaign_id": "K\\u002d\\"1\\"", "Sent": 3, "customer_id": 7} ',
        "{}",
    ]
    assert collect_sorted_rows(
        deliver({"campaign_events/a.json": "\r\n".join(lines)})
        .events()
        .drop("file_path")
    ) == [
        (None,) * 6,
        ("7", 'K-"1"', None, None, False, None),
        ("C1", "", True, None, None, True),
    ]


@pytest.mark.parametrize(
    "line",
    ['{"sent":"true"}', '{"sent":1}', '[{"sent":true}]', "null", '{"sent":tr', "{} {}"],
)
def test_malformed_event_line_fails_load(deliver, line):
    with pytest.raises(Exception, match="malformed line in campaign_events/bad.json"):
        deliver({"campaign_events/bad.json": line}).events().count()


def test_reads_all_workbook_cell_types(deliver):
    shared_strings = [
        "<t>Email</t>",
        "<r><rPr><b/></rPr><t>Spring</t></r><r><t> Sale</t></r><rPh><t>reading</t></rPh>",
    ]
    rows = [
        ["notes", *reversed(CAMPAIGN_COLUMNS)],
        [
            None,
            4,
            0.08,
            "New",
            400,
            "2026-3-21",
            day("2026-03-01"),
            RawCell('t="s"><v>0</v>'),
            RawCell('t="s"><v>1</v>'),
            7,
        ],
        [],
        [None, RawCell('s="1">'), ""],
        [
            None,
            None,
            None,
            "",
            None,
            RawCell('s="3"><v>46082</v>'),
            RawCell('s="2"><v>46082.75</v>'),
            None,
            " ü_x000D_\n",
        ],
        ["only a note"],
    ]
    files = {
        "campaigns/a.xlsx": build_workbook(rows, shared_strings),
        "campaigns/b.xlsx": build_workbook(
            [CAMPAIGN_COLUMNS, ["K", None, None, RawCell('s="1"><v>1</v>'), "tbd"]],
            from_1904=True,
        ),
    }
    start_date = day("2026-03-01")
    end_date = day("2026-03-21")
    assert collect_sorted_rows(deliver(files).campaigns()) == [
        (
            "campaigns/a.xlsx",
            2,
            "7",
            "Spring Sale",
            "Email",
            start_date,
            end_date,
            400,
            "New",
            0.08,
            4,
        ),
        ("campaigns/a.xlsx", 5, None, " ü\r\n", None, start_date, *[None] * 5),
        ("campaigns/a.xlsx", 6, *[None] * 9),
        ("campaigns/b.xlsx", 2, "K", None, None, day("1904-01-02"), *[None] * 5),
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"not a zip file",
        build_workbook([CAMPAIGN_COLUMNS[1:]]),
        build_workbook([[], CAMPAIGN_COLUMNS]),
        build_workbook([CAMPAIGN_COLUMNS, ["K", *[None] * 4, "400"]]),
    ],
    ids=["unreadable", "missing column", "header not in row 1", "text for a number"],
)
def test_invalid_workbook_raises_with_file_name(archive, content):
    with pytest.raises(Exception, match="campaigns/bad.xlsx"):
        archive({"campaigns/bad.xlsx": content}).campaigns().count()


def test_schema_inference_uses_all_values_across_files(deliver):
    json_lines = [
        '{"flag":true,"whole":1,"number":1,"text":"true","a:":"x","gone":null,"twice":"a","twice":2}',
        '{"flag":null,"whole":-9223372036854775808,"number":1.0,"text":"q\\"","mixed":true,"nested":{"k":"v"}}',
        '{"number":1e3,"mixed":1,"huge":9223372036854775808,"text":""}',
    ]
    landing = deliver(
        {
            "customers/a.csv": '\ufeffflag,whole,number,date\nTRUE,"1",1,2026-01-01\nfalse,-2,2.0,\n',
            "customers/b.csv": "number,huge,mixed\n,9223372036854775808,true\n3,1,1",
            "customers/c.csv": "unused\n",
            "campaign_events/a.json": "\n".join(json_lines * 2),
        }
    )
    inferred_df = infer_schemas(landing, ["customers"], ["campaign_events"])
    assert {
        (dataset[:2], column): tuple(rest)
        for dataset, column, *rest in collect_sorted_rows(inferred_df)
    } == {
        ("cu", "flag"): ("boolean", 2, 2),
        ("cu", "whole"): ("bigint", 2, 2),
        ("cu", "number"): ("double", 3, 1),
        ("cu", "date"): ("string", 1, 3),
        ("cu", "huge"): ("double", 2, 2),
        ("cu", "mixed"): ("string", 2, 2),
        ("cu", "unused"): ("string", 0, 4),
        ("ca", "flag"): ("boolean", 2, 4),
        ("ca", "whole"): ("bigint", 4, 2),
        ("ca", "number"): ("double", 6, 0),
        ("ca", "text"): ("string", 6, 0),
        ("ca", "a:"): ("string", 2, 4),
        ("ca", "gone"): ("string", 0, 6),
        ("ca", "twice"): ("bigint", 2, 4),
        ("ca", "mixed"): ("string", 4, 2),
        ("ca", "nested"): ("string", 2, 4),
        ("ca", "huge"): ("double", 2, 4),
    }


def test_restore_prevents_path_traversal_and_hidden_files(table, tmp_path):
    paths = [
        "customers/a.csv",
        "a.csv",
        "../../a.csv",
        "customers/../a.csv",
        "customers/_hidden.csv",
        "customers/",
    ]
    rows = [
        (path, "customers", at("2026-01-01"), f"{CUSTOMERS_HEADER}\n{path},,".encode())
        for path in paths
    ]
    landing = restore_files(
        FileArchive(table(rows, schemas.RAW_FILES)), str(tmp_path / "deep" / "raw")
    )
    assert collect_sorted_rows(landing.customers(), "customer_id") == sort_rows(
        [path] for path in paths
    )
    assert {path.parent for path in tmp_path.rglob("*") if path.is_file()} == {
        tmp_path / "deep" / "raw" / "customers"
    }


def read_sample_files(data_dir, dataset):
    files = read_source_rows(data_dir, "raw_files")
    return [
        (path, content.decode("utf-8-sig"))
        for path, file_dataset, _, content in files
        if file_dataset == dataset
    ]


def read_with_csv_module(data_dir, dataset, converters):
    return sort_rows(
        [
            path,
            *(
                convert(field) if field else None
                for convert, field in zip(converters, record, strict=True)
            ),
        ]
        for path, text in read_sample_files(data_dir, dataset)
        for record in list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]
    )


def as_date(text):
    try:
        return (
            datetime.strptime(text, "%Y-%m-%d").date()
            if re.fullmatch(r"[\d-]+", text)
            else None
        )
    except ValueError:
        return None


def test_sample_customer_files_match_csv_module(spark, medium_dir):
    expected = read_with_csv_module(
        medium_dir, "customers", [str, str, lambda flag: flag.lower() == "true"]
    )
    assert (
        collect_sorted_rows(queries.read_customer_files(spark, medium_dir)) == expected
    )


@pytest.mark.parametrize(
    "read", [queries.read_transaction_files, steps.restored_transaction_files]
)
def test_sample_transaction_files_match_csv_module(spark, medium_dir, read):
    expected = read_with_csv_module(
        medium_dir, "transactions", [str, str, str, as_date, float, float, str, float]
    )
    assert collect_sorted_rows(read(spark, medium_dir)) == expected


@pytest.mark.parametrize("read", [queries.read_event_files, steps.restored_event_files])
def test_sample_event_files_match_json_module(spark, medium_dir, read):
    assert collect_sorted_rows(read(spark, medium_dir)) == sort_rows(
        [path, *map(json.loads(line).get, schemas.EVENTS.names)]
        for path, text in read_sample_files(medium_dir, "campaign_events")
        for line in filter(str.strip, text.split("\n"))
    )


def test_sample_workbooks_contain_every_campaign_referenced_by_events(
    spark, medium_dir
):
    plans = collect_sorted_rows(queries.read_plan_workbooks(spark, medium_dir))
    assert plans == collect_sorted_rows(
        steps.read_archived_plan_workbooks(spark, medium_dir)
    )
    assert set(
        collect_sorted_rows(queries.read_event_files(spark, medium_dir), "campaign_id")
    ) <= {plan[2:3] for plan in plans}


def test_inferred_sample_schemas_match_declared_schemas(spark, medium_dir):
    declared_schemas = {
        "customers": schemas.CUSTOMERS,
        "transactions": schemas.TRANSACTIONS,
        "campaign_events": schemas.EVENTS,
    }
    assert collect_sorted_rows(
        queries.infer_file_schemas(spark, medium_dir),
        "dataset",
        "column_name",
        "inferred_type",
    ) == sorted(
        (dataset, field.name, field.dataType.simpleString())
        for dataset, schema in declared_schemas.items()
        for field in schema
    )
