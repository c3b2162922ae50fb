"""Audits of the stored statements: orphan rows, consistency rules, score coverage and restatements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from peerworth.functions.numeric import ColumnOrName, finite_or_null, percent
from peerworth.operators.constraints import find_orphans
from peerworth.operators.feeds import FILING_ORDER, filing_rules, filter_valid
from peerworth.operators.frames import to_long, union_all, nullify_non_finite
from peerworth.operators.ordered import with_bounded_window
from peerworth.operators.panel import (
    latest_year_subquery,
    get_latest_year_statements,
    select_quote_amounts,
)
from peerworth.operators.peers import build_peer_set
from peerworth.schemas import (
    AMOUNT_COLUMNS,
    FILING_FEED,
    FINANCIALS,
    MARKET_DATA,
    PRICE_METRICS,
    STATEMENT_KEY,
    QUALITY_METRICS,
)
from peerworth.sources.database import Database, Fundamentals, read_fundamentals

MARKET_CAP_TOLERANCE = 0.05

# Each rule is a pair of amount columns and is violated when the first exceeds the second.
CONSISTENCY_RULES = {
    "ebit_above_ebitda": ("ebit", "ebitda"),
    "ebitda_above_revenue": ("ebitda", "revenue"),
    "cash_above_current_assets": ("cash_and_equiv", "current_assets"),
    "current_above_total_assets": ("current_assets", "total_assets"),
    "equity_above_assets": ("total_equity", "total_assets"),
}


def orphan_rows(
    companies: DataFrame, financials: DataFrame, market_data: DataFrame
) -> DataFrame:
    """Return the statements and quotes whose ticker has no exact match in the companies table."""
    statements = financials.select(
        lit(FINANCIALS.name).alias("dataset"), *STATEMENT_KEY
    )
    quotes = market_data.select(lit(MARKET_DATA.name).alias("dataset"), "ticker")
    return find_orphans(union_all([statements, quotes]), companies)


def find_rule_violations(financials: DataFrame, market_data: DataFrame) -> DataFrame:
    """Return one row per statement and violated rule. Only the latest year is joined to the quotes."""
    market_cap_diff = F.abs(
        col("market_cap") - col("price") * col("shares_outstanding")
    )
    latest_with_quotes = get_latest_year_statements(financials).join(
        select_quote_amounts(market_data), "ticker"
    )
    statement_violations = _check_rules(
        financials, CONSISTENCY_RULES | {"negative_capex": (lit(0.0), "capex")}
    )
    quote_violations = _check_rules(
        latest_with_quotes,
        {"cap_mismatch": (market_cap_diff, MARKET_CAP_TOLERANCE * F.abs("market_cap"))},
    )
    return statement_violations.unionByName(quote_violations)


def _check_rules(
    statements: DataFrame, rules: dict[str, tuple[ColumnOrName, ColumnOrName]]
) -> DataFrame:
    operands = {
        name: {"left_value": finite_or_null(left), "right_value": finite_or_null(right)}
        for name, (left, right) in rules.items()
    }
    return to_long(statements, STATEMENT_KEY, "rule_name", operands).filter(
        "left_value > right_value"
    )


def diagnose_missing_scores(inputs: Fundamentals) -> DataFrame:
    """Return each company's data completeness and the first reason, if any, that it has no score.

    A peer has a score if and only if it has both a price metric and a quality metric, so no ranking is needed.
    """
    companies, financials, market_data = inputs
    has_score = (
        coalesce(*PRICE_METRICS).isNotNull() & coalesce(*QUALITY_METRICS).isNotNull()
    )
    year_coverage = financials.groupBy("ticker").agg(
        count("*").cast("int").alias("year_count"),
        F.min("fiscal_year").alias("first_year"),
        F.max("fiscal_year").alias("last_year"),
    )
    quote_age = datediff(market_data.agg(F.max("as_of_date")).scalar(), "as_of_date")
    quotes = market_data.select(
        "ticker", lit(True).alias("quoted"), quote_age.alias("quote_age_days")
    )
    status = (
        when(isnull("year_count"), "no_statements")
        .when(col("last_year") < latest_year_subquery(financials), "lagging")
        .when(isnull("quoted"), "no_quote")
        .when(~col("has_score"), "incomplete")
        .otherwise("scored")
    )
    return (
        companies.join(year_coverage, "ticker", "left")
        .join(quotes, "ticker", "left")
        .join(
            build_peer_set(*inputs).select("ticker", has_score.alias("has_score")),
            "ticker",
            "left",
        )
        .select(
            "ticker",
            status.alias("status"),
            coalesce("year_count", lit(0)).alias("year_count"),
            "first_year",
            "last_year",
            (col("last_year") - col("first_year") + 1 - col("year_count")).alias(
                "missing_years"
            ),
            "quote_age_days",
        )
    )


def find_restatements(financials: DataFrame, filing_feed: DataFrame) -> DataFrame:
    """Return one row per amount that a report changed from the previous version of the statement.

    The stored row is the first version. A report that follows a withdrawal has no baseline and is skipped.
    """
    filings = filter_valid(filing_feed, filing_rules()).select(
        *FINANCIALS.columns, *FILING_ORDER, "kind"
    )
    stored_versions = financials.join(
        filings.select(*STATEMENT_KEY).distinct(), list(STATEMENT_KEY), "left_semi"
    )
    versions = union_all(
        [filings.distinct(), stored_versions.withColumn("kind", lit("report"))]
    )
    version_struct = struct("kind", "filing_id", *AMOUNT_COLUMNS)
    version_pairs = with_bounded_window(
        nullify_non_finite(versions, AMOUNT_COLUMNS),
        STATEMENT_KEY,
        FILING_ORDER,
        1,
        lambda window: {"before": lag(version_struct).over(window)},
    ).filter("kind = 'report' AND before.kind = 'report'")

    previous_id = col("before.filing_id").alias("previous_filing_id")
    amounts = {
        name: {"old_value": f"before.{name}", "new_value": name}
        for name in AMOUNT_COLUMNS
    }
    old_value = col("old_value")
    new_value = col("new_value")
    return (
        to_long(
            version_pairs,
            ["filing_id", *STATEMENT_KEY, previous_id],
            "column_name",
            amounts,
        )
        .filter(~old_value.eqNullSafe(new_value))
        .select(
            "filing_id",
            "column_name",
            *STATEMENT_KEY,
            "previous_filing_id",
            old_value,
            new_value,
        )
        .withColumn("change_pct", percent(new_value - old_value, F.abs(old_value)))
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored statements and quotes whose ticker has no company row."""
    return orphan_rows(*read_fundamentals(spark, data_dir))


def statement_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored statements whose amounts are inconsistent with each other or with the quote."""
    _, financials, market_data = read_fundamentals(spark, data_dir)
    return find_rule_violations(financials, market_data)


def score_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each company has a score and, if not, which data is missing."""
    return diagnose_missing_scores(read_fundamentals(spark, data_dir))


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every amount that a filing changed from the previous version of the statement."""
    source = Database(spark, data_dir)
    return find_restatements(source.read(FINANCIALS), source.read(FILING_FEED))
