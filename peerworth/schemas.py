"""Table definitions: schemas, primary keys, not-null constraints and defaults.

Amounts and share counts are in crore, so prices are per share. Percentages are multiplied by 100.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
UTC_TIMESTAMP = TimestampNTZType()

LABEL_COLUMNS = ("name", "sector", "industry", "country", "currency")
AMOUNT_COLUMNS = (
    "revenue",
    "ebitda",
    "ebit",
    "net_income",
    "total_assets",
    "total_equity",
    "total_debt",
    "cash_and_equiv",
    "current_assets",
    "current_liabilities",
    "capex",
    "operating_cash_flow",
    "shares_outstanding",
)

# Ratios are computed for every fiscal year; multiples also require a quote.
YEARLY_RATIOS = (
    "revenue_growth",
    "ebitda_margin",
    "net_margin",
    "roe",
    "roa",
    "debt_to_equity",
    "current_ratio",
)
MULTIPLES = ("pe_ratio", "ev_ebitda", "pb_ratio", "fcf_yield")

# The two components of the composite score: lower is better for price, higher is better for quality.
PRICE_METRICS = ("pe_ratio", "ev_ebitda", "pb_ratio")
QUALITY_METRICS = (
    "roe",
    "roa",
    "ebitda_margin",
    "net_margin",
    "fcf_yield",
    "revenue_growth",
)
RANKED_METRICS = PRICE_METRICS + QUALITY_METRICS

ALL_METRICS = (*YEARLY_RATIOS, "fcf", "fcf_yield", *PRICE_METRICS)
BENCHMARKED_METRICS = (*YEARLY_RATIOS, "fcf_yield", *PRICE_METRICS)

DEFAULT_CURRENCY = "INR"


def percentile_column(metric: str) -> str:
    """Return the name of the column that holds a metric's percentile among peers."""
    return f"{metric}_pctile"


PERCENTILE_COLUMNS = tuple(map(percentile_column, RANKED_METRICS))


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, column types and constraints. In-place updates rewrite partitions based on ``part_by``."""

    name: str
    types: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    part_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)

    @property
    def required(self) -> tuple[str, ...]:
        """The columns that must not be null: the primary key and the ``not_null`` columns."""
        return self.key + self.not_null

    @property
    def schema(self) -> StructType:
        """The Spark schema. Every field is nullable, as in any Parquet table."""
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    def extended(self, name: str | None = None, /, **types: DataType) -> "Table":
        """Return a copy of this definition with additional columns and, optionally, a new name."""
        return replace(self, name=name or self.name, types={**self.types, **types})


def double_columns(*names: str) -> dict[str, DataType]:
    """Map each column name to the double type."""
    return dict.fromkeys(names, DOUBLE)


STATEMENT_KEY = ("ticker", "fiscal_year")

COMPANIES = Table(
    "companies",
    dict.fromkeys(("ticker", *LABEL_COLUMNS), TEXT),
    key=("ticker",),
    not_null=("name", "sector"),
    defaults={"currency": DEFAULT_CURRENCY},
    part_by="ticker",
)
FINANCIALS = Table(
    "financials",
    {"ticker": TEXT, "fiscal_year": INT, **double_columns(*AMOUNT_COLUMNS)},
    key=STATEMENT_KEY,
    part_by="fiscal_year",
)
MARKET_DATA = Table(
    "market_data",
    {"ticker": TEXT, **double_columns("price", "market_cap"), "as_of_date": DATE},
    key=("ticker",),
    part_by="ticker",
)
INPUT_TABLES = (COMPANIES, FINANCIALS, MARKET_DATA)

METRICS = Table(
    "metrics",
    {"ticker": TEXT, "fiscal_year": INT, **double_columns(*ALL_METRICS)},
    key=STATEMENT_KEY,
    part_by="fiscal_year",
)
SECTOR_BENCHMARKS = Table(
    "sector_benchmarks",
    {"sector": TEXT}
    | {
        f"{metric}_{stat}": DOUBLE
        for metric in BENCHMARKED_METRICS
        for stat in ("mean", "median")
    },
    key=("sector",),
    part_by="sector",
)
COMPARATIVE_VALUATION = Table(
    "comparative_valuation",
    {
        **FINANCIALS.types,
        **double_columns(*YEARLY_RATIOS, "fcf", *MULTIPLES),
        "sector": TEXT,
        **double_columns(*PERCENTILE_COLUMNS, "composite_score"),
    },
    key=("ticker",),
    part_by="sector",
)
DERIVED_TABLES = (METRICS, SECTOR_BENCHMARKS, COMPARATIVE_VALUATION)
EXPORTED_TABLES = (COMPANIES, FINANCIALS, *DERIVED_TABLES)

CSV_LINES = Table(
    "csv_lines",
    {"delivery_id": LONG, "dataset": TEXT, "line_no": LONG, "content": TEXT},
    key=("delivery_id", "dataset", "line_no"),
    part_by="delivery_id",
)
QUOTE_FEED = Table(
    "quote_feed",
    {
        "quote_id": LONG,
        "ticker": TEXT,
        **double_columns("price", "market_cap"),
        "provider": TEXT,
        "quoted_at": UTC_TIMESTAMP,
        "received_at": UTC_TIMESTAMP,
    },
    key=("quote_id",),
)
FILING_FEED = Table(
    "filing_feed",
    {
        "filing_id": LONG,
        "ticker": TEXT,
        "fiscal_year": INT,
        "kind": TEXT,
        **double_columns(*AMOUNT_COLUMNS),
        "remark": TEXT,
        "filed_at": UTC_TIMESTAMP,
        "received_at": UTC_TIMESTAMP,
    },
    key=("filing_id",),
)
COMPANY_FEED = Table(
    "company_feed",
    {
        "change_id": LONG,
        **dict.fromkeys(("ticker", "kind", *LABEL_COLUMNS, "successor"), TEXT),
        "effective_at": UTC_TIMESTAMP,
        "received_at": UTC_TIMESTAMP,
    },
    key=("change_id",),
)
PEER_LISTS = Table(
    "peer_lists", {"list_id": LONG, "ticker": TEXT, "added_at": UTC_TIMESTAMP}
)
SAVED_SCREENS = Table(
    "saved_screens",
    {
        "screen_id": LONG,
        "sector": TEXT,
        "search_text": TEXT,
        "bounds": ArrayType(
            StructType().add("metric", TEXT).add("low", DOUBLE).add("high", DOUBLE)
        ),
    },
    key=("screen_id",),
)
SECTOR_ASSUMPTIONS = Table(
    "sector_assumptions",
    {
        "sector": TEXT,
        **double_columns("margin", "growth", "debt_eq", "pe_low", "pe_high"),
    },
    key=("sector",),
)
