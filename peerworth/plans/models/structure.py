"""Multivariate analysis of the ranked metrics: correlations, PCA, style clusters and P/B-ROE regression."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    exp,
    isnotnull,
    log,
    regr_intercept,
    regr_slope,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from peerworth.functions.numeric import ColumnOrName, total
from peerworth.operators.frames import (
    broadcast_if_small,
    create_empty_table,
    with_group_aggregates,
)
from peerworth.operators.k_means import fit_centroids, nearest_centroid
from peerworth.operators.peers import (
    filter_complete_profiles,
    build_peer_set,
    score_peers,
)
from peerworth.schemas import (
    INT,
    PERCENTILE_COLUMNS,
    RANKED_METRICS,
    TEXT,
    Table,
    double_columns,
    percentile_column,
)
from peerworth.scratch import materialize
from peerworth.sources.database import read_fundamentals

MIN_POINTS = 3
NUM_FACTORS = 3
NUM_STYLE_CLUSTERS = 6
# K-means has converged when every centroid moves by less than this many percentile points.
_KMEANS_TOLERANCE = 0.1

FACTOR_LOADINGS = Table(
    "factor_loadings",
    {
        "component": INT,
        "metric": TEXT,
        **double_columns("loading", "variance", "variance_share"),
    },
    key=("component", "metric"),
)


def _is_non_constant(value: ColumnOrName) -> Column:
    """Return an aggregate that is true if the values differ. Rounding error makes a variance check unreliable."""
    return F.min(value) < F.max(value)


def _with_feature_vectors(profiles: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(PERCENTILE_COLUMNS), outputCol="features"
    ).transform(profiles)


def compute_rank_correlations(valuation: DataFrame) -> DataFrame:
    """Compute the percentile correlation per sector and metric pair, using rows where both are non-null."""
    metric_pairs_sql = ", ".join(
        f"('{a}' AS metric_a, '{b}' AS metric_b, {percentile_column(a)} AS x, {percentile_column(b)} AS y)"
        for a, b in combinations(sorted(RANKED_METRICS), 2)
    )
    x = when(isnotnull("y"), col("x"))
    y = when(isnotnull("x"), col("y"))
    is_defined = (count(x) >= MIN_POINTS) & _is_non_constant(x) & _is_non_constant(y)
    correlation = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return (
        valuation.selectExpr("sector", f"inline(array({metric_pairs_sql}))")
        .groupBy("sector", "metric_a", "metric_b")
        .agg(
            count(x).alias("pair_count"),
            when(is_defined, correlation).alias("correlation"),
        )
    )


def regress_price_to_book_on_roe(peers: DataFrame) -> DataFrame:
    """Regress log price-to-book on return on equity per sector, and compare each peer with its fitted value."""
    is_valid = (col("total_equity") > 0) & (col("pb_ratio") > 0) & isnotnull("roe")
    points = materialize(
        peers.filter(is_valid).select("ticker", "sector", "pb_ratio", "roe")
    )
    can_fit = (count("*") >= MIN_POINTS) & _is_non_constant("roe")
    log_pb = log("pb_ratio")
    sector_fits = points.groupBy("sector").agg(
        count("*").alias("point_count"),
        when(can_fit, regr_slope(log_pb, "roe")).alias("slope"),
        when(can_fit, regr_intercept(log_pb, "roe")).alias("intercept"),
    )
    fair_pb = exp(col("intercept") + col("slope") * col("roe"))
    return with_group_aggregates(points, sector_fits, ["sector"]).select(
        "ticker",
        *sector_fits.columns,
        fair_pb.alias("fair_pb"),
        try_divide("pb_ratio", fair_pb).alias("price_to_fair"),
    )


def compute_principal_components(
    valuation: DataFrame, num_components: int = NUM_FACTORS
) -> DataFrame:
    """Compute the top principal components of the nine percentiles, signed so the dominant loading is positive."""
    spark = valuation.sparkSession
    profiles = materialize(
        filter_complete_profiles(valuation).select(*PERCENTILE_COLUMNS)
    )
    total_variance, *varying_flags = profiles.agg(
        total(map(var_samp, PERCENTILE_COLUMNS)),
        *map(_is_non_constant, PERCENTILE_COLUMNS),
    ).first()
    if not any(varying_flags):
        return create_empty_table(spark, FACTOR_LOADINGS)
    model = PCA(k=num_components, inputCol="features").fit(
        _with_feature_vectors(profiles)
    )
    rows = [
        dict(
            zip(
                FACTOR_LOADINGS.columns,
                (
                    component,
                    metric,
                    loading,
                    variance_share * total_variance,
                    variance_share,
                ),
                strict=True,
            )
        )
        for component, (loadings, variance_share) in enumerate(
            zip(model.pc.toArray().T, model.explainedVariance), start=1
        )
        for metric, loading in zip(
            RANKED_METRICS, loadings * np.sign(max(loadings, key=abs)), strict=True
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), FACTOR_LOADINGS.schema)


def assign_style_clusters(
    valuation: DataFrame, num_clusters: int = NUM_STYLE_CLUSTERS
) -> DataFrame:
    """Return each peer's k-means cluster and distance to its centroid, or nulls if any percentile is missing.

    Clusters are numbered in order of their alphabetically first ticker.
    """
    peers = materialize(valuation.select("ticker", "sector", *PERCENTILE_COLUMNS))
    members = _with_clusters(filter_complete_profiles(peers), num_clusters)
    clusters = materialize(
        members.groupBy("cluster").agg(
            F.min("ticker").alias("leader"),
            struct(*(avg(n).alias(n) for n in PERCENTILE_COLUMNS)).alias("mean"),
        )
    )
    min_tickers = clusters.agg(sort_array(collect_list("leader"))).scalar()
    distance = sqrt(
        total((col(name) - col(f"mean.{name}")) ** 2 for name in PERCENTILE_COLUMNS)
    )
    assigned_df = members.join(broadcast_if_small(clusters), "cluster").select(
        "ticker",
        "sector",
        array_position(min_tickers, col("leader")).cast("int").alias("cluster_id"),
        distance.alias("distance"),
    )
    incomplete_df = peers.filter(total(map(col, PERCENTILE_COLUMNS)).isNull()).select(
        "ticker", "sector"
    )
    return assigned_df.unionByName(incomplete_df, allowMissingColumns=True)


def _with_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``cluster`` column. With at most ``num_clusters`` distinct points, each forms its own cluster."""
    points = materialize(
        profiles.groupBy(*PERCENTILE_COLUMNS).agg(count("*").alias("weight"))
    )
    if points.count() <= num_clusters:
        return profiles.withColumn("cluster", array(*PERCENTILE_COLUMNS))
    centroids = fit_centroids(
        points, PERCENTILE_COLUMNS, num_clusters, _KMEANS_TOLERANCE
    )
    return profiles.withColumn(
        "cluster", nearest_centroid(PERCENTILE_COLUMNS, centroids)["cluster"]
    )


def _compute_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_peers(build_peer_set(*read_fundamentals(spark, data_dir)))


def percentile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the ranked metrics within each sector, to identify redundant inputs to the score."""
    return compute_rank_correlations(_compute_valuation(spark, data_dir))


def percentile_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three principal components of the nine percentiles."""
    return compute_principal_components(_compute_valuation(spark, data_dir))


def style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into six styles by their quality and valuation percentiles."""
    return assign_style_clusters(_compute_valuation(spark, data_dir))


def pb_roe_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price-to-book on return on equity per sector, to find companies trading below the fitted value."""
    return regress_price_to_book_on_roe(
        build_peer_set(*read_fundamentals(spark, data_dir))
    )
