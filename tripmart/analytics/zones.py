"""Origin and destination analytics built on the two zone marts."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.measures import metrics, money_rollup, total
from tripmart.functions.sql import (
    explode_records,
    literal,
    alias_exprs,
    safe_divide,
    record,
)
from tripmart.functions.trips import IS_CLEAN, PICKUP_AREA, trip_starts_in_period
from tripmart.operators.dedup import top_n_per_group
from tripmart.plans.marts import TRIP_ENDPOINTS, roll_up, zone_coords, zone_kpis
from tripmart.schemas import ROUTE_COLUMNS
from tripmart.settings import REPORTING_PERIOD, Period
from tripmart.sources.inputs import read_trips


def revenue_by_pickup_zone(
    trips: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Rank pickup areas by revenue. Uses trips because the zone mart has no date to filter on."""
    areas = roll_up(
        zone_kpis(trips.filter(trip_starts_in_period(period))), "pickup_community_area"
    )
    return _rank_areas(areas.drop("total_trips"), "total_revenue", "revenue_rank")


def trips_by_dropoff_zone(
    trips: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Rank dropoff areas by trip count, for trips that start in the period."""
    areas = roll_up(
        zone_kpis(trips.filter(trip_starts_in_period(period))), "dropoff_community_area"
    )
    return _rank_areas(areas.drop("total_revenue"), "total_trips", "trips_rank")


def _rank_areas(areas: DataFrame, order_col: str, rank_col: str) -> DataFrame:
    """Add a descending rank. An unpartitioned window is safe with only one row per area."""
    return areas.selectExpr(
        "*", f"rank() OVER (ORDER BY {order_col} DESC) AS {rank_col}"
    )


def avg_fare_by_zone_hour(trips: DataFrame) -> DataFrame:
    """Average the non-null fares of clean trips by pickup area and hour of day."""
    return (
        trips.filter(f"{IS_CLEAN} AND trip_hour IS NOT NULL")
        .groupBy(*alias_exprs(pickup_community_area=PICKUP_AREA), "trip_hour")
        .agg(
            *alias_exprs(
                **metrics("total_trips"),
                fare_count="count(fare)",
                **metrics("avg_fare"),
            )
        )
    )


def _unpivot_pickup_dropoff(zones: DataFrame) -> DataFrame:
    sides = (
        record(side=literal(side), community_area=f"{side}_community_area")
        for side in TRIP_ENDPOINTS
    )
    return zones.select(explode_records(sides), "total_trips", "total_revenue")


def zone_map(zones: DataFrame, coords: DataFrame) -> DataFrame:
    """Sum trips and revenue by pickup and by dropoff area, keeping areas without coordinates."""
    return (
        roll_up(_unpivot_pickup_dropoff(zones), "side", "community_area")
        .join(coords, "community_area", "left")
        .selectExpr("side", "* EXCEPT (side)")
    )


def zone_net_flow(zones: DataFrame) -> DataFrame:
    """Compute each area's net flow (pickups minus dropoffs) and revenue per pickup."""
    pickups = total("if(side = 'pickup', total_trips, 0)")
    dropoffs = total("if(side = 'dropoff', total_trips, 0)")
    revenue = money_rollup("if(side = 'pickup', total_revenue, NULL)")
    return (
        _unpivot_pickup_dropoff(zones)
        .groupBy("community_area")
        .agg(
            *alias_exprs(
                pickups=pickups,
                dropoffs=dropoffs,
                net_flow=f"{pickups} - {dropoffs}",
                pickup_revenue=revenue,
                revenue_per_pickup=safe_divide(revenue, pickups),
            )
        )
    )


def top_routes(zones: DataFrame, coords: DataFrame, n: int = 5) -> DataFrame:
    """Return each pickup area's top ``n`` routes by trip count, with endpoint coordinates."""
    pickup_col, dropoff_col = ROUTE_COLUMNS
    routes = top_n_per_group(
        zones, [pickup_col], ["total_trips DESC", dropoff_col], n, "route_rank"
    )
    all_coord_cols = []
    for side in TRIP_ENDPOINTS:
        area_col = f"{side}_community_area"
        coord_cols = [f"{side}_latitude", f"{side}_longitude"]
        routes = routes.join(coords.toDF(area_col, *coord_cols), area_col, "left")
        all_coord_cols += coord_cols
    return routes.selectExpr(
        pickup_col,
        "route_rank",
        dropoff_col,
        "total_trips",
        "total_revenue",
        *all_coord_cols,
    )


def revenue_by_pickup_zone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup areas by revenue for the reporting period."""
    return revenue_by_pickup_zone(read_trips(spark, data_dir))


def trips_by_dropoff_zone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank dropoff areas by trip count for the reporting period."""
    return trips_by_dropoff_zone(read_trips(spark, data_dir))


def avg_fare_by_zone_hour_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average fare by pickup area and hour, with no minimum trip count."""
    return avg_fare_by_zone_hour(read_trips(spark, data_dir))


def zone_map_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, revenue and coordinates by area for the pickup and dropoff bubble maps."""
    trips = read_trips(spark, data_dir)
    return zone_map(zone_kpis(trips), zone_coords(trips))


def zone_net_flow_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups, dropoffs, net flow and revenue per pickup by area."""
    return zone_net_flow(zone_kpis(read_trips(spark, data_dir)))


def top_routes_by_zone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's five busiest destinations within the city, for a flow map."""
    trips = read_trips(spark, data_dir)
    return top_routes(zone_kpis(trips.dropna(subset=ROUTE_COLUMNS)), zone_coords(trips))
