"""Generate realistic synthetic statements and quotes for a company list, to load-test the other jobs.

Every random value is a hash of the seed, the ticker, the year and the variable name. The output is therefore
deterministic regardless of partitioning, and adding companies does not change the values of existing ones.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, when

from peerworth.functions.draws import scale_to_range, random_unit
from peerworth.functions.metrics import earnings_per_share
from peerworth.functions.numeric import round_half_even
from peerworth.operators.frames import (
    broadcast_if_small,
    get_latest_records,
    nullify_non_finite,
)
from peerworth.plans.export.input_files import write_input_files
from peerworth.plans.ingest.csv_folder import overwrite_inputs
from peerworth.schemas import (
    AMOUNT_COLUMNS,
    COMPANIES,
    DEFAULT_CURRENCY,
    FINANCIALS,
    MARKET_DATA,
    SECTOR_ASSUMPTIONS,
    STATEMENT_KEY,
)
from peerworth.scratch import materialize, new_scratch_folder
from peerworth.sources.csv_files import write_csv
from peerworth.sources.database import Database, Fundamentals, get_output_database

DEFAULT_SEED = 42
SAMPLE_YEARS = range(2021, 2026)
SAMPLE_COUNTRY = "India"
SAMPLE_QUOTE_DATE = date(2026, 7, 30)
MIN_PRICE = 5.0

# Bounds of each uniform random variable. A "spread" is a multiplier on the sector's assumption.
DRAW_RANGES = {
    "base_revenue": (800, 45000),
    "base_shares": (10, 250),
    "equity_per_revenue": (0.9, 1.4),
    "growth_spread": (0.7, 1.3),
    "equity_growth": (0.05, 0.18),
    "margin_spread": (0.85, 1.15),
    "debt_spread": (0.8, 1.2),
    "ebit_per_ebitda": (0.75, 0.9),
    "income_per_ebit": (0.55, 0.75),
    "cash_flow_per_ebitda": (0.6, 0.85),
    "cash_per_revenue": (0.05, 0.18),
    "current_assets_per_revenue": (0.35, 0.55),
    "current_liabilities_per_revenue": (0.22, 0.38),
    "capex_per_revenue": (0.04, 0.09),
}

# Amounts derived from earlier columns, as (base expression, random multiplier).
AMOUNT_FORMULAS = {
    "ebitda": ("revenue * margin", "margin_spread"),
    "ebit": ("ebitda", "ebit_per_ebitda"),
    "net_income": ("ebit", "income_per_ebit"),
    "operating_cash_flow": ("ebitda", "cash_flow_per_ebitda"),
    "total_debt": ("total_equity * debt_eq", "debt_spread"),
    "cash_and_equiv": ("revenue", "cash_per_revenue"),
    "current_assets": ("revenue", "current_assets_per_revenue"),
    "current_liabilities": ("revenue", "current_liabilities_per_revenue"),
    "capex": ("revenue", "capex_per_revenue"),
}
OTHER_LIABILITIES_PER_REVENUE = 0.15


def _draw_uniform(seed: int, variable: str, *keys: Column | str) -> Column:
    return scale_to_range(
        *DRAW_RANGES[variable], random_unit(seed, variable, "ticker", *keys)
    )


def seeded(
    companies: DataFrame, assumptions: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add sector assumptions and random base revenue and shares, dropping companies whose sector has no assumptions."""
    return companies.join(broadcast_if_small(assumptions), "sector").select(
        "ticker",
        "name",
        "sector",
        col("sector").alias("industry"),
        lit(SAMPLE_COUNTRY).alias("country"),
        lit(DEFAULT_CURRENCY).alias("currency"),
        "margin",
        "growth",
        "debt_eq",
        *(
            _draw_uniform(seed, name).alias(name)
            for name in ("base_revenue", "base_shares")
        ),
    )


def generate_statements(
    seeded_companies: DataFrame, years: range = SAMPLE_YEARS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one statement per seeded company and year.

    Revenue compounds from the second year and equity from the first. Each row recomputes the random values
    of earlier years instead of using a window function, so only the company list is shuffled.
    """
    revenue = col("base_revenue")
    equity = revenue * _draw_uniform(seed, "equity_per_revenue")
    for year in years:
        year_reached = (col("fiscal_year") >= year).cast("int")
        equity *= 1 + year_reached * _draw_uniform(seed, "equity_growth", lit(year))
        if year != years[0]:
            revenue *= 1 + year_reached * col("growth") * _draw_uniform(
                seed, "growth_spread", lit(year)
            )

    statements = seeded_companies.hint("rebalance", "ticker").withColumn(
        "fiscal_year", explode(lit(list(years)))
    )
    statements = statements.withColumns({"revenue": revenue, "total_equity": equity})
    for amount, (base_expr, variable) in AMOUNT_FORMULAS.items():
        statements = statements.withColumn(
            amount, expr(base_expr) * _draw_uniform(seed, variable, "fiscal_year")
        )
    assets = (
        col("total_equity")
        + col("total_debt")
        + OTHER_LIABILITIES_PER_REVENUE * col("revenue")
    )
    return statements.withColumn("total_assets", assets).select(
        *STATEMENT_KEY,
        *(
            round_half_even(name, 1).alias(name)
            for name in AMOUNT_COLUMNS
            if name != "shares_outstanding"
        ),
        col("base_shares").alias("shares_outstanding"),
    )


def generate_quotes(
    companies: DataFrame,
    financials: DataFrame,
    assumptions: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate one quote per company from its latest earnings and a random P/E within its sector's range."""
    amount_columns = ["net_income", "shares_outstanding"]
    earnings = get_latest_records(
        financials.select(*STATEMENT_KEY, *amount_columns), ["ticker"], ["fiscal_year"]
    )
    target_pe = scale_to_range(
        col("pe_low"), col("pe_high"), random_unit(seed, "target_pe", "ticker")
    )
    targets = companies.join(broadcast_if_small(assumptions), "sector").select(
        "ticker", target_pe.alias("target_pe")
    )
    implied_price = earnings_per_share() * col("target_pe")
    price = when(implied_price < MIN_PRICE, MIN_PRICE).otherwise(implied_price)
    return targets.join(nullify_non_finite(earnings, amount_columns), "ticker").select(
        *STATEMENT_KEY,
        "target_pe",
        round_half_even(price, 2).alias("price"),
        round_half_even(price * col("shares_outstanding"), 1).alias("market_cap"),
        lit(SAMPLE_QUOTE_DATE).alias("as_of_date"),
    )


def seed_companies(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add sector assumptions and random base revenue and share counts to the company list."""
    source = Database(spark, data_dir)
    return seeded(source.read(COMPANIES), source.read(SECTOR_ASSUMPTIONS), seed)


def expand_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate five years of statements with compound growth for each seeded company, and write them as CSV."""
    statements = generate_statements(seed_companies(spark, data_dir, seed), seed=seed)
    write_csv(statements, output_dir or new_scratch_folder(spark), FINANCIALS)
    return statements


def derive_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Derive a synthetic quote snapshot from earnings and sector P/E ranges, and write it as CSV."""
    tables = map(
        Database(spark, data_dir).read, (COMPANIES, FINANCIALS, SECTOR_ASSUMPTIONS)
    )
    quotes = materialize(generate_quotes(*tables, seed))
    write_csv(quotes, output_dir or new_scratch_folder(spark), MARKET_DATA)
    return quotes


def build_sample_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a full sample dataset from the company list, and write it as a validated database and as CSV files."""
    target = get_output_database(spark, output_dir)
    assumptions = Database(spark, data_dir).read(SECTOR_ASSUMPTIONS)
    companies = seed_companies(spark, data_dir, seed)
    statements = generate_statements(companies, seed=seed)
    latest_statements = statements.filter(col("fiscal_year") == SAMPLE_YEARS[-1])
    sample = Fundamentals(
        companies,
        statements,
        generate_quotes(companies, latest_statements, assumptions, seed),
    )
    counts = overwrite_inputs(sample, target)
    write_input_files(target.fundamentals(), target.location)
    return counts
