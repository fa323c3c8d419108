"""Queries compared with equivalent SQL statements (DuckDB) on the sf0.01 and odd tables."""

import math
import os

import duckdb
import pytest

from fxlake.plans import analytics, payload_checks, responses, steps, valuation

TABLES = ["fx_rates", "currency_details", "backfill_ranges", "rate_envelopes", "rate_responses"]

CASES = {
    "backfill_calendar": (responses.backfill_calendar, responses.BACKFILL_CALENDAR_SQL),
    "dedupe_rates_latest": (analytics.dedupe_rates_latest, analytics.DEDUPE_RATES_LATEST_SQL),
    "snapshot_as_of": (analytics.rates_snapshot_as_of, analytics.SNAPSHOT_AS_OF_SQL),
    "daily_rate_changes": (analytics.daily_rate_changes, analytics.DAILY_RATE_CHANGES_SQL),
    "rate_calendar_gaps": (analytics.rate_calendar_gaps, analytics.RATE_CALENDAR_GAPS_SQL),
    "stale_rate_runs": (analytics.stale_rate_runs, analytics.STALE_RATE_RUNS_SQL),
    "rate_outliers_zscore": (analytics.rate_outliers_zscore, analytics.RATE_OUTLIERS_ZSCORE_SQL),
    "top_movers_daily": (analytics.top_movers_daily, analytics.TOP_MOVERS_DAILY_SQL),
    "rolling_volatility_30d": (analytics.rolling_volatility_30d, analytics.ROLLING_VOLATILITY_30D_SQL),
    "rate_percentile_bands": (analytics.rate_percentile_bands, analytics.RATE_PERCENTILE_BANDS_SQL),
    "yearly_rate_summary": (analytics.yearly_rate_summary, analytics.YEARLY_RATE_SUMMARY_SQL),
    "monthly_ohlc": (analytics.monthly_ohlc, analytics.MONTHLY_OHLC_SQL),
    "month_end_rates": (analytics.month_end_rates, analytics.MONTH_END_RATES_SQL),
    "latest_rates_current": (analytics.latest_rates_current, analytics.LATEST_RATES_CURRENT_SQL),
    "currency_coverage_by_year": (analytics.currency_coverage_by_year, analytics.CURRENCY_COVERAGE_BY_YEAR_SQL),
    "cross_rates_majors": (analytics.cross_rates_majors, analytics.CROSS_RATES_MAJORS_SQL),
    "rebase_rates_usd": (analytics.rebase_rates_usd, analytics.REBASE_RATES_USD_SQL),
    "rates_pivot_majors": (analytics.rates_pivot_majors, analytics.RATES_PIVOT_MAJORS_SQL),
    "rate_correlation_majors": (analytics.rate_correlation_majors, analytics.RATE_CORRELATION_MAJORS_SQL),
    "effective_rate_index": (valuation.effective_rate_index, valuation.EFFECTIVE_RATE_INDEX_SQL),
    "base_currency_activity": (analytics.base_currency_activity, analytics.BASE_CURRENCY_ACTIVITY_SQL),
    "rate_key_conflicts": (analytics.rate_key_conflicts, analytics.RATE_KEY_CONFLICTS_SQL),
    "rate_revisions": (analytics.rate_revisions, analytics.RATE_REVISIONS_SQL),
    "ingest_lag_profile": (analytics.ingest_lag_profile, analytics.INGEST_LAG_PROFILE_SQL),
    "late_arrivals": (analytics.late_arrivals, analytics.LATE_ARRIVALS_SQL),
    "ingest_partition_counts": (analytics.ingest_partition_counts, analytics.INGEST_PARTITION_COUNTS_SQL),
    "unmatched_currency_codes": (analytics.unmatched_currency_codes, analytics.UNMATCHED_CURRENCY_CODES_SQL),
    "orphan_dimension_codes": (analytics.orphan_dimension_codes, analytics.ORPHAN_DIMENSION_CODES_SQL),
    "dimension_key_issues": (analytics.dimension_key_issues, analytics.DIMENSION_KEY_ISSUES_SQL),
    "enrich_rates_with_names": (analytics.enrich_rates_with_names, analytics.ENRICH_RATES_WITH_NAMES_SQL),
    "forward_fill_rates": (analytics.forward_fill_rates, analytics.FORWARD_FILL_RATES_SQL),
    "filter_ingest_window": (steps.filter_ingest_window, steps.FILTER_INGEST_WINDOW_SQL),
    "filter_currencies": (steps.filter_currencies, steps.FILTER_CURRENCIES_SQL),
    "filter_month": (steps.filter_month, steps.FILTER_MONTH_SQL),
    "join_currency_details": (steps.join_currency_details, steps.JOIN_CURRENCY_DETAILS_SQL),
    "round_rates": (steps.round_rates, steps.ROUND_RATES_SQL),
    "derive_archive_partition": (steps.derive_archive_partition, steps.DERIVE_ARCHIVE_PARTITION_SQL),
    "parse_response_dates": (responses.parse_response_dates, responses.PARSE_RESPONSE_DATES_SQL),
    "response_status_summary": (responses.response_status_summary, responses.RESPONSE_STATUS_SUMMARY_SQL),
    "duplicate_envelopes": (payload_checks.duplicate_envelopes, payload_checks.DUPLICATE_ENVELOPES_SQL),
    "late_landed_envelopes": (payload_checks.late_landed_envelopes, payload_checks.LATE_LANDED_ENVELOPES_SQL),
}


def _norm(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    def key(r):
        return tuple(f"{x:.6g}" if isinstance(x, float) else repr(x) for x in r)

    return sorted((tuple(_norm(x) for x in r) for r in rows), key=key)


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12), (x, y)
            else:
                assert u == v, (x, y)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return d, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    d, con = tables
    fn, sql = CASES[name]
    got = [tuple(r) for r in fn(spark, d).collect()]
    want = con.execute(sql).fetchall()
    _same(_sorted(got), _sorted(want))
