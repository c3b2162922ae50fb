"""Impute missing statement amounts so that more companies can be ranked on every metric.

Ratios to revenue are more stable than raw amounts. Revenue is therefore imputed first, and each
missing amount is that revenue times the ratio interpolated from the company's nearest years. The
sector median ratio is used only if the company never reported the amount.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    exp,
    isnotnull,
    isnull,
    last,
    log,
    try_divide,
    when,
)

from peerworth.functions.numeric import positive_or_null
from peerworth.operators.frames import with_group_aggregates, nullify_non_finite
from peerworth.operators.medians import summarize
from peerworth.schemas import AMOUNT_COLUMNS, STATEMENT_KEY
from peerworth.scratch import materialize
from peerworth.sources.database import read_fundamentals

# Share count does not scale with revenue, so it is imputed only from the company's own history.
SIZE_SCALED_AMOUNTS = tuple(
    name for name in AMOUNT_COLUMNS if name not in ("revenue", "shares_outstanding")
)


def impute_statements(companies: DataFrame, financials: DataFrame) -> DataFrame:
    """Return all statements with missing amounts imputed where possible. Reported amounts are unchanged.

    ``from_own_years`` and ``from_peers`` list the imputed columns. Orphan statements form one peer group.
    """
    series = {
        f"{name}_share": col(name) / positive_or_null("revenue")
        for name in SIZE_SCALED_AMOUNTS
    }
    series |= {"log_revenue": log("revenue")}
    joined_df = nullify_non_finite(financials, AMOUNT_COLUMNS).join(
        companies.select("ticker", "sector"), "ticker", "left"
    )
    statements = materialize(joined_df).withColumns(series)
    sector_medians = summarize(statements, ["sector"], list(series))
    enriched_df = with_group_aggregates(
        _with_interpolated_values(statements, [*series, "shares_outstanding"]),
        sector_medians,
        ["sector"],
    )

    def interpolated_or_median(name: str) -> Column:
        return coalesce(f"{name}_own", f"{name}_median")

    revenue = coalesce("revenue", exp(interpolated_or_median("log_revenue")))
    estimates = {
        name: revenue * interpolated_or_median(f"{name}_share")
        for name in SIZE_SCALED_AMOUNTS
    }
    estimates |= {
        "revenue": revenue,
        "shares_outstanding": col("shares_outstanding_own"),
    }
    interpolated_cols = {name: f"{name}_share_own" for name in SIZE_SCALED_AMOUNTS}
    interpolated_cols |= {
        "revenue": "log_revenue_own",
        "shares_outstanding": "shares_outstanding_own",
    }

    def list_imputed_columns(from_own_years: bool) -> Column:
        def is_imputed(name: str) -> Column:
            return (
                isnull(name)
                & estimates[name].isNotNull()
                & (isnotnull(interpolated_cols[name]) == from_own_years)
            )

        return concat_ws(
            ",", *(when(is_imputed(name), name) for name in AMOUNT_COLUMNS)
        )

    return enriched_df.select(
        *STATEMENT_KEY,
        *(coalesce(name, estimates[name]).alias(name) for name in AMOUNT_COLUMNS),
        list_imputed_columns(True).alias("from_own_years"),
        list_imputed_columns(False).alias("from_peers"),
    )


def _with_interpolated_values(statements: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<column>_own``, linearly interpolated per ticker and forward- or back-filled at the ends."""
    year = col("fiscal_year")
    for side, order in (("before", year.asc()), ("after", year.desc())):
        window = (
            Window.partitionBy("ticker")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        statements = statements.withColumns(
            {f"{n}_{side}": last(n, ignorenulls=True).over(window) for n in columns}
            | {
                f"{n}_{side}_year": last(when(isnotnull(n), year), True).over(window)
                for n in columns
            }
        )

    def interpolate(name: str) -> Column:
        prev_value = col(f"{name}_before")
        next_value = col(f"{name}_after")
        prev_year = col(f"{name}_before_year")
        fraction = try_divide(year - prev_year, col(f"{name}_after_year") - prev_year)
        return coalesce(
            prev_value + (next_value - prev_value) * fraction, prev_value, next_value
        )

    return statements.withColumns(
        {f"{name}_own": interpolate(name) for name in columns}
    )


def impute_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing statement amounts from the company's other years and from its peers."""
    companies, financials, _ = read_fundamentals(spark, data_dir)
    return impute_statements(companies, financials)
