"""Generate seeded input tables with occasional dirty values in every type of field.

All data is synthetic and deliberately corrupted for testing. The data is skewed: one listing
accounts for about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from salesmix.functions.dates import MONTH_NAMES
from salesmix.schemas import HISTORY_TABLES

NON_FINITE_NUMBERS = ["NaN", "inf", "-Infinity", "1e999"]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "N/A",
    *NON_FINITE_NUMBERS,
    "5d",
    "0x1p3",
    "1_0",
    "٣",
    "+",
]
EDGE_CASE_NUMBERS = [" 3 ", "2.0", "+2", "-1.5", ".5", "4.", "1e1", "-0"]
INVALID_AMOUNTS = [*INVALID_NUMBERS, "$", "EUR 12,50", "($5.00)", "1 2", "\t5"]
EDGE_CASE_AMOUNTS = ["12,50", "-$8.00", "$-8", " £1,040.00 ", "$ 7", "$0.00"]
INVALID_DATES = [
    None,
    "",
    "pending",
    "43500",
    "2019",
    "2019-02",
    "2019-02-30",
    "25/01/2019",
    "1/5/19",
]
EDGE_CASE_DATES = [
    " 2019-1-5 ",
    "1/31/2019T23:59",
    "2019-01-31T23:30:00-08:00",
    "2020-02-29",
    "1500-03-01",
]
INVALID_MONTHS = [None, "", "Sept", "7", "Mayday"]

# The last two SKUs sort in opposite orders by code point and by UTF-16 code unit.
SKUS = [*(f"S{n}" for n in range(14)), "s1", "S1 ", "", "A3", "Ａ", "\U0001f600"]
ASINS = [*(f"A{n}" for n in range(24)), "a1", "A1 ", ""]
BRANDS = ["Acme", "Acme", "Acme", ' Küche, "Pro" ', "", None]
GROUPS = ["Mugs", "Mugs", "Mugs", "茶碗\nlarge", None]


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def maybe_corrupt(value, *replacement_groups):
        replacements = [
            replacement for group in replacement_groups for replacement in group
        ]
        return rng.choice(replacements) if rng.random() < 0.06 else value

    def random_date() -> date:
        month_offset = rng.choice([0, 1, 2, 5, 11, 12, 13, 14, 23, 24])
        return date(
            2018 + month_offset // 12,
            month_offset % 12 + 1,
            rng.choice([1, 2, 3, 8, 16, 17, 28]),
        )

    def random_export_time(event_date: date) -> datetime:
        lagged_date = event_date + timedelta(days=rng.choice([31] * 8 + [200, 400]))
        return datetime(lagged_date.year, lagged_date.month, 3)

    def random_asin() -> str | None:
        return maybe_corrupt("A0" if rng.random() < 0.33 else rng.choice(ASINS), [None])

    def random_marketplace() -> str | None:
        return maybe_corrupt(rng.choice(["US", "US", "UK"]), [None, "us", ""])

    def make_raw_month(event_date: date) -> str | None:
        name = MONTH_NAMES[event_date.month - 1]
        return maybe_corrupt(
            name, INVALID_MONTHS, [name.upper(), f" {name.lower()} "] * 2
        )

    def make_raw_year(event_date: date) -> str | None:
        return maybe_corrupt(
            str(event_date.year),
            INVALID_NUMBERS,
            [f"{event_date.year}.9", "0", "10000", "1e30"] * 3,
        )

    def make_order_row() -> tuple:
        event_date = random_date()
        edge_case_quantities = [
            None,
            0.0,
            -1.0,
            -1.0,
            1.5,
            0.25,
            40.0,
            float("nan"),
            float("inf"),
        ]
        qty = rng.choice([1.0, 1.0, 2.0, 3.0])
        price = f"${rng.choice([8, 15, 15.5, 16, 20, 21]) * qty:.2f}"
        raw_date = rng.choice(
            [
                f"{event_date} 13:22:10",
                f"{event_date.month}/{event_date.day}/{event_date.year} 9:05",
            ]
        )
        exported_at = random_export_time(event_date)
        return (
            maybe_corrupt(raw_date, INVALID_DATES, EDGE_CASE_DATES),
            random_marketplace(),
            random_asin(),
            maybe_corrupt(price, INVALID_AMOUNTS, EDGE_CASE_AMOUNTS),
            maybe_corrupt(qty, edge_case_quantities),
            rng.choice(["No", "No", "No", "No", None, "Yes", " YES", "requested"]),
            maybe_corrupt(
                rng.choice(["Amazon US"] * 7 + ["Non-Amazon"]), [None, "non-amazon"]
            ),
            maybe_corrupt(price, INVALID_AMOUNTS, EDGE_CASE_AMOUNTS),
            f"ORDERS {exported_at:%Y-%m} {rng.choice('ab')}.csv",
            exported_at,
        )

    def make_ppc_row() -> tuple:
        event_date = random_date()
        exported_at = random_export_time(event_date)
        year = maybe_corrupt(event_date.year, [None, 0, 10000])
        date_parts = (
            year,
            make_raw_month(event_date),
            maybe_corrupt(event_date.day, [None, 0, 31]),
        )
        date_fields = rng.choice(
            [
                (event_date, None, None, None),
                (None, *date_parts),
                (random_date(), *date_parts),
            ]
        )
        order_count = maybe_corrupt(rng.randrange(4), [None, -9, 60])
        return (
            *date_fields,
            random_marketplace(),
            random_asin(),
            order_count,
            f"SALESPERDAY {rng.choice('ab')}.xlsx",
            exported_at,
        )

    def make_stockout_row() -> tuple:
        event_date = random_date()
        file_name = maybe_corrupt(
            f"INVENTORY {MONTH_NAMES[event_date.month - 1]} {event_date.year}.csv",
            ["INVENTORY 12019 dismayed JUNE 2018.csv"],
            ["INVENTORY 2019-01.csv", "INVENTORY May.csv"],
        )
        days = maybe_corrupt(rng.choice([0, 0, 2, 9, 31]), [None, -2, 45])
        return (
            random_marketplace(),
            random_asin(),
            days,
            maybe_corrupt(str(event_date), INVALID_DATES, EDGE_CASE_DATES),
            file_name,
            random_export_time(event_date),
        )

    def make_limit_row() -> tuple:
        event_date = random_date()
        return (
            maybe_corrupt(rng.choice(SKUS), [None]),
            make_raw_year(event_date),
            make_raw_month(event_date),
            maybe_corrupt(
                rng.choice(["20", "30"]), INVALID_NUMBERS, EDGE_CASE_NUMBERS, ["$20"]
            ),
            maybe_corrupt(
                rng.choice(["0.25", "0.5", "0.2"]),
                INVALID_NUMBERS,
                EDGE_CASE_NUMBERS,
                ["20%"],
            ),
        )

    def make_history_row() -> tuple:
        event_date = random_date()
        return (
            maybe_corrupt(rng.choice(SKUS), [None]),
            random_marketplace(),
            make_raw_year(event_date),
            make_raw_month(event_date),
            maybe_corrupt(
                str(event_date.day), INVALID_NUMBERS, EDGE_CASE_NUMBERS, ["31"]
            ),
            maybe_corrupt(str(rng.randrange(5)), INVALID_NUMBERS, EDGE_CASE_NUMBERS),
            maybe_corrupt(
                rng.choice(["9.5", "12"]), INVALID_NUMBERS, EDGE_CASE_NUMBERS
            ),
        )

    def make_campaign_row(campaign_id: int) -> tuple:
        start_date = random_date()
        end_date = start_date + timedelta(days=rng.choice([-3, 0, 1, 14, 60]))
        spend = maybe_corrupt(
            rng.choice([2.5, 10.0]), [None, 0.0, float("nan"), float("inf")]
        )
        period = maybe_corrupt(start_date, [None]), maybe_corrupt(
            end_date, [None, date.max]
        )
        return campaign_id, random_marketplace(), random_asin(), *period, spend

    def generate_with_duplicates(row_factory, count: int) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    asin_sku_pairs = [
        (asin, rng.choice(SKUS)) for asin in ASINS[:22] + ASINS[:6] + [""]
    ]
    product_skus = SKUS[1:] + rng.sample(SKUS, 5) + [None]
    positions = rng.sample(range(100), len(product_skus))
    return {
        "order_lines": generate_with_duplicates(make_order_row, 3000),
        "ppc_lines": generate_with_duplicates(make_ppc_row, 500),
        "stockout_lines": generate_with_duplicates(make_stockout_row, 400),
        "asin_map": [*asin_sku_pairs, *asin_sku_pairs[:3], (None, "S1"), ("A23", None)],
        "product_map": [
            (position, sku, rng.choice(BRANDS), rng.choice(GROUPS))
            for position, sku in zip(positions, product_skus)
        ],
        "liquidation_limits": generate_with_duplicates(make_limit_row, 300),
        **{
            table: generate_with_duplicates(make_history_row, 300)
            for table in HISTORY_TABLES
        },
        "ad_campaigns": [make_campaign_row(campaign_id) for campaign_id in range(300)],
    }
