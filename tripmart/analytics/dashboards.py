"""Build and publish the tables for the four dashboards from a stored model."""

from functools import partial

from pyspark.sql import DataFrame

from tripmart.analytics import demand, market, revenue, zones
from tripmart.functions.dates import date_in_period
from tripmart.functions.trips import trip_starts_in_period
from tripmart.plans.model import TripModel
from tripmart.session import run_concurrently
from tripmart.settings import REPORTING_PERIOD, Period
from tripmart.sources.csv_files import write_csv


def build_dashboard_tables(
    model: TripModel, period: Period = REPORTING_PERIOD
) -> dict[str, DataFrame]:
    """Return one DataFrame per chart, keyed by ``dashboard/chart``.

    The zone maps ignore ``period`` because their mart aggregates over all dates. The fact table is
    read only for metrics that no mart provides: average fares and distinct taxis per period.
    """
    trips_df = model.fact.read().filter(trip_starts_in_period(period))
    daily_df, hourly_df, payments_df = (
        model.marts[name].read().filter(date_in_period("trip_date", period))
        for name in ("daily_kpis", "hourly_kpis", "payment_kpis")
    )
    routes_df = model.marts["zone_kpis"].read()
    coords_df = model.marts["zone_coords"].read()
    return {
        "revenue/scorecards": revenue.scorecards(trips_df, period),
        "revenue/trend": revenue.daily_trend(trips_df),
        "revenue/components": revenue.revenue_components(daily_df),
        "revenue/correlation": revenue.revenue_correlation(daily_df),
        "revenue/alerts": revenue.revenue_drop_alerts(daily_df),
        "demand/by_hour": demand.sum_trips_by(hourly_df, "trip_hour"),
        "demand/by_weekday": demand.sum_trips_by(hourly_df, "trip_weekday"),
        "demand/heatmap": demand.hour_weekday_heatmap(hourly_df),
        "market/payment_mix": market.payment_mix(payments_df),
        "market/company_shares": market.company_market_share(payments_df),
        "market/payment_mix_by_company": market.payment_mix_by_company(payments_df),
        "zones/map": zones.zone_map(routes_df, coords_df),
        "zones/net_flow": zones.zone_net_flow(routes_df),
    }


def publish_dashboards(
    model: TripModel, output_dir: str, period: Period = REPORTING_PERIOD
) -> None:
    """Write each dashboard table to a CSV file, overwriting any previous output."""
    jobs = []
    for name, df in build_dashboard_tables(model, period).items():
        parent_dir, _, filename = f"{output_dir}/{name}.csv".rpartition("/")
        jobs.append(partial(write_csv, df, df.columns, parent_dir, filename))
    run_concurrently(model.spark, jobs)
