"""Generate small random tables that satisfy their key constraints but are otherwise full of edge cases.

All data is synthetic, including the corrupt CSV lines. Values are drawn from small pools so that ties
are common, and timestamps use coarse intervals so that they fall exactly on boundaries.
"""

import math
from datetime import date, datetime, timedelta
from random import Random

from peerworth.schemas import ALL_METRICS, AMOUNT_COLUMNS, INPUT_TABLES, TEXT, Table
from tests.tables import make_csv_line_rows

HOT = "HOT"
TICKERS = [
    HOT,
    "NA",
    "1E5",
    "007",
    "7",
    "",
    " a",
    "A",
    "a",
    "Ｚ",
    "𝒵",
    "a,b",
    'q"',
    "ALL",
    "null",
]
TICKERS += [f"T{number:02d}" for number in range(45)]
ORPHAN_TICKERS = ["hot", "T01 ", "ORPHAN"]
SECTORS = ["Big"] * 8 + ["Mid"] * 4 + ["big", "Big ", "ALL", "", "Café, Bar/Pub=1"]
COMPANY_NAMES = [
    'Acme "Prime", Ltd',
    "100% Pure_Co",
    "back\\slash\\",
    " pad ",
    "two\nlines",
    "cr\r\nlf",
    "cr\ronly",
]
COMPANY_NAMES += [
    "ЗОРЯ",
    "Éclor",
    "",
    "NA",
    '"',
    "#first",
    "\ttab",
    "😀 Inc",
    "x" * 5000,
    '\\"',
]
EDGE_CASE_NUMBERS = [
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -40.0,
    -5.5,
    1e-4,
    0.05,
    7e3,
    3e9,
]
START_TIME = datetime(2026, 8, 25)
ARRIVAL_DELAYS = [timedelta(seconds=0.25)] * 8 + [
    timedelta(hours=hours) for hours in (-2, 1, 3, 24, 100)
]
ARRIVAL_DELAYS += [timedelta(hours=hours, microseconds=1) for hours in (1, 24)]

EDGE_CASE_CSV_FIELDS = [
    "",
    " ",
    '""',
    "NA",
    " n/a ",
    "#N/A",
    "None",
    "none",
    '"1,204.5"',
    "12.5d",
    "FY2024",
    "1e999",
]
EDGE_CASE_CSV_FIELDS += [
    "+.5",
    "5.",
    ".",
    "-0",
    " 1E2 ",
    "Infinity",
    "0x10",
    "٣",
    "\t3",
    "0000002024",
    "2024.0",
]
EDGE_CASE_CSV_FIELDS += [
    '"open',
    '"shut"tail',
    'in"side',
    '"a""b"',
    ' "late"',
    "a\\",
    '"a\\"',
    '"""',
    "a,b",
]
EDGE_CASE_CSV_FIELDS += [
    "2026-02-30",
    " 2026-02-28 ",
    "2026-2-3",
    "2026-03-01T00",
    '"' + 'long""' * 4000 + '"',
]


def generate_source_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    random = Random(seed)
    return {
        "companies": [
            {"ticker": ticker, **_generate_company_attributes(random)}
            for ticker in TICKERS
        ],
        "financials": _generate_financials(random),
        "market_data": _generate_market_data(random),
        "csv_lines": _generate_csv_lines(random),
        "quote_feed": _generate_feed(
            random, 900, "quote_id", "quoted_at", _generate_quote_payload
        ),
        "filing_feed": _generate_feed(
            random, 300, "filing_id", "filed_at", _generate_filing_payload
        ),
        "company_feed": _generate_feed(
            random, 150, "change_id", "effective_at", _generate_company_change_payload
        ),
        "peer_lists": _generate_peer_lists(random),
        "saved_screens": _generate_screens(random),
        "sector_assumptions": [
            {
                "sector": sector,
                "margin": 0.2,
                "growth": 0.1,
                "debt_eq": 0.5,
                "pe_low": 20.0,
                "pe_high": 100.0,
            }
            for sector in ("Big", "Mid", "", "Unused")
        ],
    }


def _generate_number(random: Random) -> float | None:
    if random.random() < 0.15:
        return random.choice(EDGE_CASE_NUMBERS)
    return random.choice(
        [10.0, 20.0, 40.0, 50.0, 100.0, round(random.lognormvariate(4, 1), 1)]
    )


def _generate_company_attributes(random: Random) -> dict:
    return {
        "name": random.choice(COMPANY_NAMES),
        "sector": random.choice(SECTORS),
        "industry": random.choice(["Pumps", "Pumps", "", "", None, None, "Rare"]),
        "country": random.choice(["India", "", None]),
        "currency": random.choice(["INR", None]),
    }


def _generate_amounts(random: Random) -> dict:
    return {name: _generate_number(random) for name in AMOUNT_COLUMNS}


def _generate_financials(random: Random) -> list[dict]:
    """Generate financial statements. About a fifth of the tickers share identical amounts in most years."""
    years = range(2018, 2026)
    shared_amounts = {year: _generate_amounts(random) for year in years}
    rows = []
    for ticker in TICKERS[:-2] + ORPHAN_TICKERS:
        duplicate_rate = random.choice([0, 0, 0, 0, 0, 0, 0, 0.3, 0.7, 1])
        for year in years:
            amounts = (
                shared_amounts[year]
                if random.random() < duplicate_rate
                else _generate_amounts(random)
            )
            if ticker == HOT:
                amounts = amounts | {"net_income": 10.0, "shares_outstanding": 20.0}
            if ticker == HOT or random.random() < 0.85:
                rows.append({"ticker": ticker, "fiscal_year": year, **amounts})
    random.shuffle(rows)
    return rows


def _generate_market_data(random: Random) -> list[dict]:
    dates = [date(2026, 3, 31)] * 4 + [
        None,
        date(2026, 10, 3),
        date(2026, 10, 9),
        date(2027, 1, 1),
    ]
    return [
        {
            "ticker": t,
            "price": _generate_number(random),
            "market_cap": _generate_number(random),
            "as_of_date": random.choice(dates),
        }
        for t in TICKERS + ORPHAN_TICKERS
        if random.random() < 0.9
    ]


def _generate_feed(
    random: Random,
    num_messages: int,
    id_column: str,
    time_column: str,
    generate_payload,
) -> list[dict]:
    """Generate a skewed feed with a third of its messages on one ticker. Some are duplicated, one of them many times."""
    rows = []
    for message_id in range(num_messages):
        event_time = START_TIME + timedelta(hours=12 * random.randrange(95))
        row = {
            "ticker": (
                HOT
                if random.random() < 1 / 3
                else random.choice(TICKERS + ORPHAN_TICKERS)
            ),
            time_column: event_time,
            **generate_payload(random),
        }
        row = {
            name: None if random.random() < 0.02 else value
            for name, value in row.items()
        }
        rows.append(
            row
            | {
                id_column: message_id,
                "received_at": event_time + random.choice(ARRIVAL_DELAYS),
            }
        )
    rows += random.sample(rows, num_messages // 10) + [rows[0]] * (num_messages // 3)
    random.shuffle(rows)
    return rows


def _generate_quote_payload(random: Random) -> dict:
    return {
        "price": _generate_number(random),
        "market_cap": _generate_number(random),
        "provider": random.choice(["p", "P", ""]),
    }


def _generate_filing_payload(random: Random) -> dict:
    kind = random.choice(["report"] * 5 + ["withdraw"] * 3 + ["Report"])
    return {
        "fiscal_year": random.choice([2022, 2024, 2025, 2025, 2026, 2026]),
        "kind": kind,
        **_generate_amounts(random),
    }


def _generate_company_change_payload(random: Random) -> dict:
    kind = random.choice(["upsert"] * 3 + ["delist"] * 5 + ["DELIST"])
    return {
        "kind": kind,
        "successor": random.choice([*TICKERS, *ORPHAN_TICKERS, None, "NEW"]),
        **_generate_company_attributes(random),
    }


def _generate_peer_lists(random: Random) -> list[dict]:
    sizes = [30, 12] + [random.randint(1, 3) for _ in range(30)]
    return [
        {"list_id": list_id, "ticker": ticker}
        for list_id, size in enumerate(sizes)
        for ticker in random.choices(
            [*TICKERS, *ORPHAN_TICKERS, None, *[HOT] * 10], k=size
        )
    ]


def _generate_screens(random: Random) -> list[dict]:
    def generate_bound() -> dict | None:
        low, high = random.choice(
            [(None, None), (0.0, None), (None, 100.0), (1.0, 100.0), (5.0, 1.0)]
        )
        bound = {
            "metric": random.choice([*ALL_METRICS, None, "ROE"]),
            "low": low,
            "high": high,
        }
        return None if random.random() < 0.1 else bound

    return [
        {
            "screen_id": screen_id,
            "sector": random.choice(["ALL", "ALL", None, "Big", "big", "", "Nowhere"]),
            "search_text": random.choice(
                [None, "", "", "%", "_", "\\", "зор", "éCL", "t0", " ", "\n", "."]
            ),
            "bounds": random.choice(
                [
                    None,
                    [],
                    [generate_bound()],
                    [generate_bound()],
                    [generate_bound(), generate_bound()],
                ]
            ),
        }
        for screen_id in range(60)
    ]


def _generate_csv_lines(random: Random) -> list[dict]:
    """Generate three valid deliveries and several corrupt ones, with missing, empty and malformed headers."""
    rows = make_csv_line_rows(20, "notes", "anything", "at all") + make_csv_line_rows(
        21, "companies", "", "x", "x,y"
    )
    rows += make_csv_line_rows(22, "market_data", '"ticker,price', "A,1")
    rows += [
        row
        for table in INPUT_TABLES
        for row in make_csv_line_rows(23, table.name, ",".join(table.columns))
    ]
    for delivery_id in range(1, 9):
        for table in INPUT_TABLES:
            is_valid = delivery_id in (2, 4, 5)
            file_rows = make_csv_line_rows(
                delivery_id,
                table.name,
                *_generate_csv_file_lines(random, table, is_valid),
            )
            rows += file_rows if is_valid or random.random() < 0.85 else file_rows[1:]
    random.shuffle(rows)
    return rows


def _generate_csv_file_lines(random: Random, table: Table, is_valid: bool) -> list[str]:
    dropped_column = random.choice(
        [name for name in table.columns if not is_valid or name not in table.required]
    )
    header = [
        name
        for name in table.columns
        if name != dropped_column or random.random() < 0.6
    ]
    header += ["extra", random.choice(header)]
    random.shuffle(header)

    def generate_field(name: str, ticker: str, year: int) -> str:
        if not is_valid and random.random() < 0.07:
            return random.choice(EDGE_CASE_CSV_FIELDS)
        if name in table.key:
            return ticker if name == "ticker" else f" {year}"
        if table.types.get(name, TEXT) == TEXT:
            return random.choice(["Big", '"A ""b"", c"', "NA"])
        return (
            "2026-03-31"
            if name == "as_of_date"
            else random.choice(["NA", '"20"', "-4e1", *"123456789"])
        )

    years = (2024, 2025) if "fiscal_year" in table.key else (2025,)
    keys = [
        (ticker, year) for ticker in ["NA", "007", *TICKERS[15:35]] for year in years
    ]
    sampled_keys = (
        random.sample(keys, len(keys) - 4) if is_valid else random.choices(keys, k=50)
    )
    lines = [
        ",".join(generate_field(name, *key) for name in header) for key in sampled_keys
    ] + [""]
    if not is_valid:
        lines += lines[:3]
    return [
        random.choice(["", "\ufeff"])
        + ",".join(random.choice([n, f'"{n}"']) for n in header),
        *lines,
    ]
