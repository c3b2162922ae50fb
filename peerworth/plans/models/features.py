"""Feature engineering shared by the predictive models. Features never use data from later years."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lag, lit, log, when

from peerworth.functions.draws import hash_bucket
from peerworth.functions.numeric import clamp, positive_or_null
from peerworth.operators.frames import nullify_non_finite
from peerworth.operators.ordered import with_row_number
from peerworth.operators.panel import ticker_year_window
from peerworth.schemas import AMOUNT_COLUMNS

NUM_FOLDS = 4

# A larger annual change in log revenue is treated as a unit error rather than growth.
MAX_ABS_LOG_GROWTH = 1.0


class FeatureSpec(NamedTuple):
    """A scale-free feature's SQL expression, clamping bounds and default for missing values."""

    formula: str
    low: float
    high: float
    typical: float


FEATURE_SPECS = {
    "size": FeatureSpec("ln(sales)", 0.0, 15.0, 7.0),
    "growth": FeatureSpec("log_growth", -0.5, 0.5, 0.05),
    "ebitda_margin": FeatureSpec("ebitda / sales", -0.6, 0.6, 0.15),
    "operating_margin": FeatureSpec("ebit / sales", -0.6, 0.6, 0.1),
    "net_margin": FeatureSpec("net_income / sales", -0.6, 0.6, 0.05),
    "cash_margin": FeatureSpec("operating_cash_flow / sales", -0.6, 0.6, 0.1),
    "equity_return": FeatureSpec("asinh(20 * net_income / equity)", -3.0, 3.5, 1.5),
    "investment": FeatureSpec("ln(capex / sales)", -6.0, 0.0, -3.0),
    "depreciation": FeatureSpec("ln((ebitda - ebit) / sales)", -6.0, 0.0, -3.0),
    "asset_intensity": FeatureSpec("ln(assets / sales)", -2.0, 3.0, 0.0),
    "leverage": FeatureSpec("total_debt / assets", 0.0, 1.0, 0.25),
}

# Each feature has two columns: the current year's value and the company's running mean (``usual_<name>``).
FEATURES = {
    column: spec
    for name, spec in FEATURE_SPECS.items()
    for column in (name, f"usual_{name}")
}


def with_features(financials: DataFrame) -> DataFrame:
    """Add the feature columns to each statement, filling nulls with the company's running mean."""
    window = ticker_year_window()
    log_sales = log("sales")
    year = col("fiscal_year")
    log_growth = (log_sales - lag(log_sales).over(window)) / (
        year - lag(year).over(window)
    )
    denominators = {
        "sales": "revenue",
        "equity": "total_equity",
        "assets": "total_assets",
    }
    return (
        nullify_non_finite(financials, AMOUNT_COLUMNS)
        .withColumns(
            {name: positive_or_null(amount) for name, amount in denominators.items()}
        )
        .withColumn(
            "log_growth", when(F.abs(log_growth) < MAX_ABS_LOG_GROWTH, log_growth)
        )
        .withColumns(
            {
                name: clamp(expr(s.formula), s.low, s.high)
                for name, s in FEATURE_SPECS.items()
            }
        )
        .withColumns(
            {f"usual_{name}": avg(name).over(window) for name in FEATURE_SPECS}
        )
        .withColumns({name: coalesce(name, f"usual_{name}") for name in FEATURE_SPECS})
    )


def build_model_terms(df: DataFrame) -> list[Column]:
    """Build regression terms from the features in ``df``, with nulls filled and ranges scaled to a width of 6.

    With this fixed scale, regularisation also shrinks the coefficients of low-variance features.
    """
    specs = {name: FEATURES[name] for name in df.columns if name in FEATURES}
    return [
        coalesce(name, lit(s.typical)) * (6 / (s.high - s.low))
        for name, s in specs.items()
    ]


def assign_statement_fold() -> Column:
    """Return the cross-validation fold of a statement.

    Share classes of one company have identical financials, so they are assigned to the same fold to
    prevent label leakage.
    """
    fallback_key = when(coalesce("revenue", "total_assets").isNull(), col("ticker"))
    return hash_bucket(NUM_FOLDS, "revenue", "total_assets", fallback_key)


def ensure_usable_folds(df: DataFrame, is_labelled: Column) -> DataFrame:
    """Reassign folds round-robin if all labelled rows share one ``fold``, which would have no training data."""
    if df.filter(is_labelled).select("fold").distinct().count() > 1:
        return df
    numbered_df = with_row_number(df, [], [is_labelled, "ticker"])
    return numbered_df.withColumn(
        "fold", (col("position") % NUM_FOLDS).cast("int")
    ).drop("position")
