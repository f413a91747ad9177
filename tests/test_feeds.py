"""Compare feed ingestion with pure-Python reference parsers. The corrupted lines are synthetic test data."""

import json
import random
import re

import pytest

from funnelyard import schemas
from funnelyard.sources import feeds, queries
from tests.support import at, collect_sorted_rows, read_source_rows
from tests.test_landing import TRANSACTIONS_HEADER, as_date

EVENT_LINES = [
    '{"customer_id":"C1","campaign_id":"K1","sent":true,"opened":false,"clicked":null,"converted":false}',
    '{"campaign_id": "K\\u002d1", "trace": {"hops": [1, 2.5e3], "sent": "x"}, "customer_id": " ü😀"}',
    '{"customer_id":7,"customer_id":"C1","campaign_id":"K1","sent":true,"sent":false}',
    '{"customer_id":"C1","customer_id":null,"campaign_id":"K1"}',
    '{"customer_id":"C1","campaign_id":"K1","sent":true,"sent":false}',
    '{"customer_id":"C1","campaign_id":"K1","sent":"true"}',
    '{"customer_id":"C1","campaign_id":"K1","sent":{"k":1,"k":2}}',
    '{"customer_id":"C1","campaign_id":"K1","trace":{"k":1,"k":2},"end_of_line":0}',
    '{"customer_id":"123","campaign_id":"true","Sent":1}',
    '{"customer_id":"","campaign_id":["K1"]}',
    '{"customer_id":"C1","campaign_id":"K1","score":NaN}',
    '{"customer_id":"C1","campaign_id":"K1"},{"end_of_line":0}]',
    "{'customer_id':'C1','campaign_id':'K1'}",
    "null",
    "\t",
]
TRANSACTION_LINES = [
    "T1,C1,K1,2026-3-2,10.50,0,Completed,-10.5",
    '"T2"," C,1 ","","2026-02-30","1","","Held, ""manual""\n",""',
    ',C1,K1,2026-03-02,1,1,"""",1',
    "T3,,,,1.,.5,,+1",
    'T4,,,,"1,5",,,1e3',
    TRANSACTIONS_HEADER,
]


def fuzz_lines(lines, count):
    """Return the original lines, null and blank lines, and `count` copies with one or two random character edits."""
    rng = random.Random(0)
    results = [*lines, None, "", "   "]
    for line in rng.choices(lines, k=count):
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(line))
            inserted = rng.choice(["", *'",:{}[]\\ \t\n-.0e'])
            line = line[:position] + inserted + line[position + rng.randint(0, 1) :]
        results.append(line)
    return results


def reject(constant):
    raise ValueError(constant)


def judge_event(line):
    try:
        event = json.loads(line, parse_constant=reject)
    except ValueError:
        return "malformed"
    if not isinstance(event, dict):
        return "malformed"
    values = [event.get(name) for name in schemas.EVENTS.names]
    if any(
        not isinstance(value, expected_type | None)
        for value, expected_type in zip(values, [str] * 2 + [bool] * 4, strict=True)
    ):
        return "wrong_type"
    return values if all(values[:2]) else "missing_key"


def parse_csv_strictly(line):
    """Parse a CSV record character by character and return its fields, or None if the quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare" if state == "start" else state
    return None if state == "quoted" else fields


def judge_transaction(line):
    fields = parse_csv_strictly(line)
    if fields is None or len(fields) != 8:
        return "malformed"
    if fields[0] == "transaction_id":
        return "header"
    if not all(
        re.fullmatch(r"(-?[0-9]+(\.[0-9]+)?)?", fields[position])
        for position in (4, 5, 7)
    ):
        return "bad_amount"
    converters = [str, str, str, as_date, float, float, str, float]
    values = [
        convert(field) if field else None
        for convert, field in zip(converters, fields, strict=True)
    ]
    return values if fields[0] else "missing_key"


@pytest.mark.parametrize(
    "feed, seeds, ingest, judge, width",
    [
        ("campaign_events", EVENT_LINES, queries.ingest_event_lines, judge_event, 6),
        (
            "transactions",
            TRANSACTION_LINES,
            queries.ingest_transaction_lines,
            judge_transaction,
            8,
        ),
    ],
    ids=["events", "transactions"],
)
def test_line_validation_matches_reference_parser(
    spark, dataset, medium_dir, feed, seeds, ingest, judge, width
):
    lines = fuzz_lines(seeds, 4_000) + [
        line for _, _, line, _ in read_source_rows(medium_dir, "feed_lines")
    ]
    feed_rows = [
        (line_id, feed, line, at("2026-01-01")) for line_id, line in enumerate(lines)
    ]
    data = dataset(feed_lines=[*feed_rows, (-1, "another feed", "", at("2026-01-01"))])
    for line, (_, *actual) in zip(
        lines, collect_sorted_rows(ingest(spark, data.folder)), strict=True
    ):
        expected = judge(line) if line and line.strip(" ") else "blank"
        assert actual == (
            [expected, *[None] * width]
            if isinstance(expected, str)
            else ["ok", *expected]
        ), repr(line)


def test_rejected_lines_are_quarantined_unchanged(spark, table, tmp_path):
    received_at = at("2026-01-01 10:00")
    lines_df = table(
        [(1, "", EVENT_LINES[0], received_at), (2, "", ' {"cut', received_at)],
        schemas.FEED_LINES,
    )
    feeds.write_validated_lines(feeds.validate_event_lines(lines_df), str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/accepted")) == [
        (1, "C1", "K1", True, False, None, False)
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        (2, "malformed", ' {"cut', received_at)
    ]
