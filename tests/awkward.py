"""Generate a small synthetic test dataset dominated by edge cases.

Values are drawn from small domains, so ties, duplicates, conflicts, nulls and boundary values are frequent.
The keys are skewed: one customer and one campaign account for about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta

CUSTOMER_IDS = [f"CUS-{number}" for number in range(1, 25)] + [
    "cus-1",
    "CUS-2 ",
    "",
    "ü😀",
    "\uffee",
    None,
]
CAMPAIGN_IDS = [f"CMP-{number}" for number in range(1, 13)] + [
    "cmp-1",
    "CMP-2 ",
    "",
    "😀",
    "\uffee",
    "a/b=c",
    None,
]
SEGMENTS = ["New", "Active", "High Value", "At Risk"] * 3 + [
    "high value",
    "New ",
    "",
    'a,"b"\r\n\\',
    None,
]
CHANNELS = ["Email", "SMS", "Push"] * 3 + ["email", "", None]
STATUSES = ["Completed"] * 4 + ["Refunded"] * 2 + ["refunded", "", None]
AMOUNTS = [
    41.25,
    186.85,
    54.95,
    100.0,
    90.0,
    10.0,
    0.1,
    0.2,
    0.0,
    -0.0,
    -90.0,
    -100.0,
    123456789012.34,
    None,
]
FLAGS = [True, True, False, False, None]
INVALID_DATES = [
    "2026-02-30",
    "03/04/2026",
    "2026-03",
    "2026-03-01 10:00:00",
    " 2026-03-01",
    "2026-03-01\n",
    "",
    None,
]
START = datetime(2025, 10, 5)
START_TIME = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return random rows keyed by table name, for use with `write_dataset`."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_customer_id() -> str | None:
        return choice(["CUS-1", choice(CUSTOMER_IDS), choice(CUSTOMER_IDS)])

    def random_campaign_id() -> str | None:
        return choice(["CMP-1", choice(CAMPAIGN_IDS), choice(CAMPAIGN_IDS)])

    def random_date_string() -> str | None:
        day: date = (
            START.date()
            + choice([0, 1, 6, 7, 8, 31, 89, 90, 91, 92, 118, 119, 120, 181, 208, 209])
            * DAY
        )
        return choice(
            [day.isoformat()] * 6
            + [f"{day.year}-{day.month}-{day.day}", choice(INVALID_DATES)]
        )

    def random_timestamp() -> datetime:
        midnight = START + choice([0, 1, 2, 3, 31, 90, 91]) * DAY
        return (
            midnight
            + choice([0, 0, 30, 60, 150]) * MINUTE
            + choice([0, 0, 1, -1]) * START_TIME
        )

    def make_transaction(index: int) -> tuple:
        transaction_id = choice(
            [f"TRX-{index}"] * 12 + ["TRX-1", f"TRX-{index + 1}", None]
        )
        amounts = choice(AMOUNTS), choice([0.0, 0.0, 10.0, 4.12, None])
        return (
            transaction_id,
            random_customer_id(),
            random_campaign_id(),
            random_date_string(),
            *amounts,
            choice(STATUSES),
            choice(AMOUNTS),
        )

    def make_campaign(campaign_id: str | None) -> tuple:
        attributes = (
            choice([100.0, 0.3, 0.0, -5.0, 2500.75, None]),
            choice(SEGMENTS),
            choice([0.25, 0.5, 0.0, None]),
        )
        return (
            campaign_id,
            choice(SEGMENTS),
            choice(CHANNELS),
            random_date_string(),
            random_date_string(),
            *attributes,
            choice([1.0, 0.0, None]),
        )

    def make_touch_event(index: int) -> tuple:
        event_time = random_timestamp()
        delay = choice(
            [START_TIME * 0] * 4
            + [
                HOUR,
                HOUR + START_TIME,
                DAY,
                DAY + START_TIME,
                -DAY,
                -DAY - START_TIME,
                30 * DAY,
            ]
        )
        stage = choice(
            ["sent", "opened", "clicked", "clicked", "clicked", "converted"] * 3
            + ["Opened", "bounced", None]
        )
        return (
            index,
            random_customer_id(),
            random_campaign_id(),
            stage,
            choice([event_time] * 15 + [None]),
            event_time + delay,
        )

    def random_operation() -> str:
        return choice(["upsert", "upsert", "upsert", "delete", "Delete"])

    def make_customer_update(index: int) -> tuple:
        return (
            index,
            random_customer_id() or "CUS-99",
            random_operation(),
            choice(["New", "Active", None]),
            choice(FLAGS),
            random_timestamp(),
            random_timestamp(),
        )

    def make_correction(index: int) -> tuple:
        transaction_id = f"TRX-{rng.randrange(170, 210)}"
        return (
            index,
            transaction_id,
            *make_transaction(0)[1:],
            random_operation(),
            choice(SEGMENTS),
            random_timestamp(),
            random_timestamp(),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 6)
        return rng.sample(rows, len(rows))

    return {
        "customers": add_duplicates(
            [
                (key, choice(SEGMENTS), choice(FLAGS))
                for key in [*CUSTOMER_IDS[:20], *CUSTOMER_IDS[-4:], "CUS-3", None]
            ]
        ),
        "campaigns": add_duplicates(
            [
                make_campaign(key)
                for key in [*CAMPAIGN_IDS[:11], *CAMPAIGN_IDS[-5:], "CMP-3", "unsent"]
            ]
        ),
        "campaign_events": add_duplicates(
            [
                (random_customer_id(), random_campaign_id(), *rng.choices(FLAGS, k=4))
                for _ in range(130)
            ]
        ),
        "campaign_transactions": add_duplicates(
            [make_transaction(index) for index in range(200)]
        ),
        "checkouts": [
            (
                checkout_id,
                random_customer_id(),
                random_campaign_id(),
                choice(FLAGS),
                choice(AMOUNTS),
                choice([0, 7, -3, 400, None]),
                choice(STATUSES),
            )
            for checkout_id in {
                rng.randrange(-(2**bits), 2**bits)
                for bits in (5, 18, 42, 63)
                for _ in range(30)
            }
        ],
        "touch_log": add_duplicates([make_touch_event(index) for index in range(700)]),
        "customer_updates": add_duplicates(
            [make_customer_update(index) for index in range(120)]
        ),
        "transaction_corrections": add_duplicates(
            [make_correction(index) for index in range(120)]
        ),
        "campaign_holdouts": add_duplicates(
            [(random_customer_id(), random_campaign_id()) for _ in range(90)]
        ),
    }
