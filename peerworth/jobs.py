"""Registry of all jobs. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from peerworth.plans.audits.duplicates import duplicate_groups, duplicate_listings
from peerworth.plans.audits.outliers import metric_outliers, quote_spike_check
from peerworth.plans.audits.statements import (
    check_foreign_key,
    restatement_audit,
    score_coverage_audit,
    statement_sanity_checks,
)
from peerworth.plans.export.bundle import bundle_scan, export_bundle, export_stored
from peerworth.plans.export.input_files import csv_export
from peerworth.plans.history.sector_years import (
    backfill_benchmark_history,
    quality_transitions,
)
from peerworth.plans.history.track_records import five_year_summary, growth_streaks
from peerworth.plans.ingest.csv_folder import (
    load_and_refresh,
    load_csv_folder,
    register_delivery,
)
from peerworth.plans.ingest.full_run import full_run_from_csv, load_deliveries
from peerworth.plans.ingest.scans import (
    check_not_null,
    check_primary_key,
    csv_scan_companies,
    csv_scan_financials,
    csv_scan_market_data,
    delivery_reconciliation,
)
from peerworth.plans.ingest.strict_load import load_inputs
from peerworth.plans.ingest.tolerant_load import load_with_quarantine
from peerworth.plans.maintenance.membership import sector_membership_history
from peerworth.plans.maintenance.merges import (
    merge_company_changes,
    merge_filings,
    merge_quotes,
)
from peerworth.plans.maintenance.metric_changes import incremental_metrics_refresh
from peerworth.plans.models.anomalies import statement_anomaly_scores
from peerworth.plans.models.forecasts import loss_risk_model, revenue_forecast
from peerworth.plans.models.imputation import impute_missing_amounts
from peerworth.plans.models.margins import expected_margins
from peerworth.plans.models.second_opinions import (
    fair_multiple_model,
    sector_classifier,
)
from peerworth.plans.models.structure import (
    pb_roe_regression,
    percentile_correlations,
    percentile_factors,
    style_clusters,
)
from peerworth.plans.networks.links import peer_communities, ticker_succession
from peerworth.plans.peers.benchmarks import (
    benchmark_rollup,
    clipped_benchmarks,
    leave_one_out_benchmarks,
    sector_aggregate_multiples,
)
from peerworth.plans.peers.comparables import closest_peers_by_size, similar_companies
from peerworth.plans.peers.corrected import deduplicated_valuation, repair_sector_labels
from peerworth.plans.peers.pricing import (
    capped_portfolio_weights,
    peer_implied_price,
    valuation_frontier_layers,
)
from peerworth.plans.peers.regrouped import industry_valuation, peer_list_valuation
from peerworth.plans.peers.returns import roe_breakdown
from peerworth.plans.prices.performance import price_risk_profile, sector_price_index
from peerworth.plans.prices.point_in_time import point_in_time_multiples
from peerworth.plans.prices.providers import approx_feed_delays, approx_quote_coverage
from peerworth.plans.prices.rescoring import (
    month_end_valuation,
    score_backtest,
    score_movers,
)
from peerworth.plans.reports.ad_hoc import run_sql
from peerworth.plans.reports.company_sheets import (
    company_history,
    company_overview,
    company_trends,
    company_vs_sector,
    kpi_sheet_labels,
)
from peerworth.plans.reports.coverage import coverage_summary, sector_directory
from peerworth.plans.reports.leaderboards import (
    peer_list_lookup,
    top_picks_per_sector,
    valuation_ledger,
    valuation_map,
)
from peerworth.plans.reports.screens import (
    company_screen,
    company_search,
    threshold_screen,
)
from peerworth.plans.reports.stored import serve_report, stored_company_reports
from peerworth.plans.sample_data.generation import (
    build_sample_database,
    derive_quotes,
    expand_statements,
    seed_companies,
)
from peerworth.plans.valuation.derived_tables import (
    comparative_valuation,
    compute_metrics,
    peer_benchmarks,
    refresh_analytics,
    valuation_bridge,
)
from peerworth.plans.valuation.estimates import (
    approx_sector_quantiles,
    approx_valuation_scores,
)
from peerworth.streaming.alerts import stream_valuation_alerts
from peerworth.streaming.bars import stream_daily_bars, stream_live_multiples
from peerworth.streaming.ingestion import stream_delivery_ingest, stream_quote_archive
from peerworth.streaming.reactions import stream_filing_reaction
from peerworth.streaming.silences import stream_stale_quotes
from peerworth.streaming.valuation import stream_refresh_valuation

JOBS_BY_CATEGORY = {
    "ingest": (
        load_csv_folder,
        load_and_refresh,
        register_delivery,
        load_deliveries,
        full_run_from_csv,
        csv_scan_companies,
        csv_scan_financials,
        csv_scan_market_data,
        check_primary_key,
        check_not_null,
        delivery_reconciliation,
        load_inputs,
        load_with_quarantine,
    ),
    "valuation": (
        compute_metrics,
        peer_benchmarks,
        comparative_valuation,
        refresh_analytics,
        valuation_bridge,
        approx_sector_quantiles,
        approx_valuation_scores,
    ),
    "export": (
        export_bundle,
        export_stored,
        bundle_scan,
        csv_export,
    ),
    "reports": (
        run_sql,
        company_overview,
        kpi_sheet_labels,
        company_trends,
        company_history,
        company_vs_sector,
        coverage_summary,
        sector_directory,
        valuation_ledger,
        top_picks_per_sector,
        valuation_map,
        peer_list_lookup,
        company_search,
        company_screen,
        threshold_screen,
        serve_report,
        stored_company_reports,
    ),
    "maintenance": (
        sector_membership_history,
        merge_company_changes,
        merge_filings,
        merge_quotes,
        incremental_metrics_refresh,
    ),
    "audits": (
        duplicate_listings,
        duplicate_groups,
        metric_outliers,
        quote_spike_check,
        check_foreign_key,
        statement_sanity_checks,
        score_coverage_audit,
        restatement_audit,
    ),
    "peers": (
        benchmark_rollup,
        leave_one_out_benchmarks,
        clipped_benchmarks,
        sector_aggregate_multiples,
        closest_peers_by_size,
        similar_companies,
        peer_implied_price,
        valuation_frontier_layers,
        capped_portfolio_weights,
        industry_valuation,
        peer_list_valuation,
        roe_breakdown,
        deduplicated_valuation,
        repair_sector_labels,
    ),
    "history": (
        backfill_benchmark_history,
        quality_transitions,
        five_year_summary,
        growth_streaks,
    ),
    "prices": (
        price_risk_profile,
        sector_price_index,
        point_in_time_multiples,
        approx_quote_coverage,
        approx_feed_delays,
        score_movers,
        month_end_valuation,
        score_backtest,
    ),
    "networks": (
        ticker_succession,
        peer_communities,
    ),
    "models": (
        statement_anomaly_scores,
        revenue_forecast,
        loss_risk_model,
        impute_missing_amounts,
        expected_margins,
        fair_multiple_model,
        sector_classifier,
        percentile_correlations,
        percentile_factors,
        style_clusters,
        pb_roe_regression,
    ),
    "sample data": (
        seed_companies,
        expand_statements,
        derive_quotes,
        build_sample_database,
    ),
    "streaming": (
        stream_valuation_alerts,
        stream_daily_bars,
        stream_live_multiples,
        stream_quote_archive,
        stream_delivery_ingest,
        stream_filing_reaction,
        stream_stale_quotes,
        stream_refresh_valuation,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}
