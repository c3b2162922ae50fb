"""End-to-end test from CSV files to scores, using synthetic financials with independently computed results."""

import pytest

from peerworth import jobs
from peerworth.schemas import (
    COMPARATIVE_VALUATION,
    FINANCIALS,
    METRICS,
    PERCENTILE_COLUMNS,
    RANKED_METRICS,
    SECTOR_BENCHMARKS,
)
from peerworth.sources.database import Database
from tests.compare import assert_same_rows

CSV_FILES = {
    "companies": """ticker,name,sector
INFT,Infotrek Systems,IT Services
MRTI,Maroti Suzuki,Auto & Ancillary
TAMO,Tatva Motors,Auto & Ancillary
BAJA,Bajaja Auto,Auto & Ancillary
EIMO,Eichar Motors,Auto & Ancillary
UVAM,Ultraviolette Automotive,EV / Clean Mobility
""",
    # Only revenue is needed for the prior year.
    "financials": f"""{",".join(FINANCIALS.columns)}
INFT,2024,24636.3,,,,,,,,,,,,
INFT,2025,27877.6,6784.4,5276.4,3925.2,45083.6,36598.7,4303.3,4636.8,13090.8,10245.0,1238.5,4403.0,238.1714335383799
MRTI,2024,61384.0,,,,,,,,,,,,
MRTI,2025,68813.5,10244.6,8312.5,6058.3,144290.5,95804.0,38164.4,3719.2,33053.4,19196.5,5726.5,7358.7,92.04931984928466
TAMO,2024,12135.5,,,,,,,,,,,,
TAMO,2025,13414.4,1665.7,1257.6,711.4,28434.0,19092.4,7329.4,1660.4,6544.8,4669.5,670.8,1069.2,218.46956030934658
BAJA,2024,43595.4,,,,,,,,,,,,
BAJA,2025,49425.9,6128.4,4937.4,3690.8,74748.3,44413.9,22920.5,6189.5,21634.9,16609.2,3179.7,5015.2,179.55417435685627
EIMO,2024,29139.4,,,,,,,,,,,,
EIMO,2025,33619.9,4337.3,3802.2,2703.9,70913.5,43442.0,22428.6,2580.6,12519.5,8847.4,1440.8,3178.4,76.43867133641238
UVAM,2024,5751.4,,,,,,,,,,,,
UVAM,2025,7766.1,803.7,608.6,453.6,8350.8,4404.3,2781.6,1178.2,3598.8,2626.1,651.8,563.4,39.30637936240643
""",
    "market_data": """ticker,price,market_cap
INFT,261.29,62231.4
MRTI,3534.04,325306.1
TAMO,59.55,13009.6
BAJA,1046.86,187967.9
EIMO,1853.6,141686.6
UVAM,572.64,22508.5
""",
}

# The nine percentiles per ticker, followed by the composite score.
EXPECTED_SCORES = {
    "BAJA": (50, 50, 100, 100, 100, 25, 50, 50, 75, 0.0),
    "EIMO": (75, 100, 50, 50, 50, 75, 75, 75, 100, -4.2),
    "MRTI": (100, 75, 75, 75, 75, 100, 100, 25, 50, -12.5),
    "TAMO": (25, 25, 25, 25, 25, 50, 25, 100, 25, 16.7),
    "UVAM": (100, 100, 100, 100, 100, 100, 100, 100, 100, 0.0),
}
# Benchmarks for the nine ranked metrics in the Auto & Ancillary sector (four companies).
EXPECTED_BENCHMARKS = {
    "mean": (43.83, 29.24, 2.89, 6.15, 3.86, 13.15, 7.4, 1.44, 12.85),
    "median": (51.66, 34.26, 3.33, 6.27, 4.01, 12.66, 7.75, 1.1, 12.74),
}
EXPECTED_INFT_METRICS = {
    "revenue_growth": 13.1566022495,
    "ebitda_margin": 24.3363847677,
    "net_margin": 14.0801216747,
    "roe": 10.7249711055,
    "roa": 8.7064919394,
    "debt_to_equity": 0.1175806791,
    "current_ratio": 1.2777745242,
    "fcf": 3164.5,
    "fcf_yield": 5.085053526,
    "pe_ratio": 15.8544313332,
    "ev_ebitda": 9.1235628795,
    "pb_ratio": 1.7003718711,
}


def test_metrics_benchmarks_and_scores_match_known_values(spark, tmp_path):
    for name, text in CSV_FILES.items():
        (tmp_path / f"{name}.csv").write_text(text)
    database = Database(spark, tmp_path / "database")
    jobs.load_and_refresh(spark, str(tmp_path), database.location)

    metrics_df = (
        database.read(METRICS)
        .filter("ticker = 'INFT' AND fiscal_year = 2025")
        .select(*EXPECTED_INFT_METRICS)
    )
    assert metrics_df.first().asDict() == pytest.approx(EXPECTED_INFT_METRICS, abs=1e-9)
    scores_df = database.read(COMPARATIVE_VALUATION).select(
        "ticker", *PERCENTILE_COLUMNS, "composite_score"
    )
    assert_same_rows(
        scores_df.filter("ticker <> 'INFT'"),
        [(t, *map(float, row)) for t, row in EXPECTED_SCORES.items()],
        0,
    )
    sector_row = (
        database.read(SECTOR_BENCHMARKS).filter("sector = 'Auto & Ancillary'").first()
    )
    assert {
        stat: tuple(sector_row[f"{name}_{stat}"] for name in RANKED_METRICS)
        for stat in EXPECTED_BENCHMARKS
    } == EXPECTED_BENCHMARKS
