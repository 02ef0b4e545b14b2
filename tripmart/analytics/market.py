"""Market metrics by company and payment type."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.dates import week_start
from tripmart.functions.measures import cents_to_money, to_cents, metrics, total
from tripmart.functions.sql import alias_exprs, safe_divide
from tripmart.functions.trips import IS_CLEAN
from tripmart.operators.dedup import top_n_per_group
from tripmart.operators.ordering import with_rank, with_shares
from tripmart.plans.marts import payment_kpis, roll_up
from tripmart.sources.inputs import read_trips


def payment_mix(payments_df: DataFrame) -> DataFrame:
    """Aggregate the payment mart to trip and revenue totals and shares by payment type."""
    by_type_df = roll_up(payments_df, "payment_type")
    return with_shares(
        by_type_df, trip_share="total_trips", revenue_share="total_revenue"
    ).rows


def company_market_share(payments_df: DataFrame) -> DataFrame:
    """Aggregate the payment mart to trips, revenue, revenue share and revenue rank by company."""
    company_shares = with_shares(
        roll_up(payments_df, "company"), revenue_share="total_revenue"
    )
    return with_rank(company_shares, "total_revenue", "revenue_rank")


def payment_mix_by_company(payments_df: DataFrame) -> DataFrame:
    """Compute each payment type's share of trips within each company."""
    return (
        roll_up(payments_df, "company", "payment_type")
        .drop("total_revenue")
        .selectExpr(
            "*", "sum(total_trips) OVER (PARTITION BY company) AS company_trips"
        )
        .selectExpr("*", f"{safe_divide('total_trips', 'company_trips')} AS trip_share")
    )


def market_concentration(payments_df: DataFrame) -> DataFrame:
    """Compute each week's top company, top-three revenue share and Herfindahl index.

    Only companies with positive revenue that week are included.
    """
    company_revenue_df = roll_up(
        payments_df, *alias_exprs(week_start=week_start("trip_date")), "company"
    ).filter("total_revenue > 0")
    weekly_totals_df = company_revenue_df.groupBy("week_start").agg(
        *alias_exprs(
            company_count="count(company)",
            revenue="sum(total_revenue)",
            squares="sum(pow(total_revenue, 2))",
        )
    )
    top_companies_df = (
        top_n_per_group(
            company_revenue_df,
            ["week_start"],
            ["total_revenue DESC", "company"],
            3,
            "place",
        )
        .groupBy("week_start")
        .agg(
            *alias_exprs(
                top_company="min_by(company, place)", top_revenue="sum(total_revenue)"
            )
        )
    )
    return weekly_totals_df.join(top_companies_df, "week_start").selectExpr(
        "week_start",
        "company_count",
        "top_company",
        f"{safe_divide('top_revenue', 'revenue')} AS top_three_share",
        "squares / pow(revenue, 2) AS concentration_index",
    )


def tips_by_payment_type(trips_df: DataFrame) -> DataFrame:
    """Compute tip counts, totals and rates for clean trips by payment type, including null."""
    return (
        trips_df.filter(IS_CLEAN)
        .groupBy("payment_type")
        .agg(
            *alias_exprs(
                **metrics("total_trips"),
                tipped_trips="count_if(tips > 0)",
                **metrics("total_tips"),
                avg_tip_rate=f"avg(if(fare > 0, {safe_divide('tips', 'fare')}, NULL))",
            )
        )
    )


def kpi_cube(trips_df: DataFrame) -> DataFrame:
    """Build a KPI cube of clean trips over week, company and payment type.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for week, 2 for company and 1 for
    payment type.
    """
    dimensions = ("week_start", "company", "payment_type")
    # Pre-aggregate per taxi so the cube's 8x row expansion applies to taxi-weeks, not raw trips.
    per_taxi_df = (
        trips_df.filter(IS_CLEAN)
        .groupBy(
            *alias_exprs(week_start=week_start("trip_date")),
            "company",
            "payment_type",
            "taxi_id",
        )
        .agg(
            *alias_exprs(
                trips="count(*)",
                revenue=total(to_cents("trip_total")),
                tips=total(to_cents("tips")),
            )
        )
    )
    measures = {
        "total_trips": total("trips"),
        **metrics("active_taxis"),
        "total_revenue": cents_to_money(total("revenue")),
        "total_tips": cents_to_money(total("tips")),
    }
    return (
        per_taxi_df.cube(*dimensions)
        .agg(*alias_exprs(rollup_level="int(grouping_id())", **measures))
        .selectExpr("rollup_level", *dimensions, *measures)
    )


def payment_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breakdown of trips and revenue by payment type."""
    return payment_mix(payment_kpis(read_trips(spark, data_dir)))


def company_market_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by revenue."""
    return company_market_share(payment_kpis(read_trips(spark, data_dir)))


def payment_mix_by_company_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's mix of cash and digital payment types."""
    return payment_mix_by_company(payment_kpis(read_trips(spark, data_dir)))


def market_concentration_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly revenue concentration among the largest companies."""
    return market_concentration(payment_kpis(read_trips(spark, data_dir)))


def tips_by_payment_type_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tipping across card, app and cash payments."""
    return tips_by_payment_type(read_trips(spark, data_dir))


def kpi_cube_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per dashboard filter, with exact taxi counts that can't be summed from marts."""
    return kpi_cube(read_trips(spark, data_dir))
