"""Field groups and table schemas for the analytic model."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
STRING_MAP = MapType(STRING, STRING)


def build_schema(fields: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Typed trip fields, in fact table column order.
TRIP_FIELDS = {
    "trip_id": STRING,
    "taxi_id": STRING,
    "trip_start_timestamp": TIMESTAMP,
    "trip_end_timestamp": TIMESTAMP,
    "trip_seconds": INT,
    "trip_miles": DOUBLE,
    "pickup_community_area": INT,
    "dropoff_community_area": INT,
    "fare": MONEY,
    "tips": MONEY,
    "tolls": MONEY,
    "extras": MONEY,
    "trip_total": MONEY,
    "payment_type": STRING,
    "company": STRING,
    "pickup_centroid_latitude": DOUBLE,
    "pickup_centroid_longitude": DOUBLE,
    "dropoff_centroid_latitude": DOUBLE,
    "dropoff_centroid_longitude": DOUBLE,
}

DERIVED_FIELDS = {
    "trip_date": DATE,
    "trip_hour": INT,
    "trip_weekday": INT,
    "revenue_per_mile": DOUBLE,
    "tip_rate": DOUBLE,
    "is_outlier": INT,
}

TRACT_FIELDS = {"pickup_census_tract": STRING, "dropoff_census_tract": STRING}

GEOJSON_POINT = build_schema({"type": STRING, "coordinates": ArrayType(DOUBLE)})
LOCATION_FIELDS = {
    "pickup_centroid_location": GEOJSON_POINT,
    "dropoff_centroid_location": GEOJSON_POINT,
}

# All source fields are strings, except for two GeoJSON points that duplicate the coordinates.
STRING_FIELDS = (*TRIP_FIELDS, *TRACT_FIELDS)
DECLARED_FIELDS = (*STRING_FIELDS, *LOCATION_FIELDS)

ROUTE_COLUMNS = ("pickup_community_area", "dropoff_community_area")


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and key of a stored table.

    With a ``date_column``, rows can be read and overwritten by date. A ``calendar_sized`` table
    has only a few rows per date, regardless of trip volume. ``looked_up_by`` lists the lookup
    columns for batches that fetch full rows rather than only checking whether a key exists.
    """

    name: str
    fields: dict[str, DataType]
    key: tuple[str, ...]
    date_column: str | None = None
    calendar_sized: bool = False
    looked_up_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return build_schema(self.fields)

    def with_fields(self, **fields: DataType) -> TableSpec:
        return replace(self, fields={**self.fields, **fields})

    def narrowed(self, name: str, *fields: str) -> TableSpec:
        """Return a renamed spec with only the key, the date column and the given fields."""
        selected = {*self.key, self.date_column, *fields}
        return replace(
            self,
            name=name,
            fields={f: t for f, t in self.fields.items() if f in selected},
        )


FACT_TRIPS = TableSpec(
    "fact_trips", {**TRIP_FIELDS, **DERIVED_FIELDS}, ("trip_id",), "trip_date"
)

STAGING = TableSpec(
    "staging",
    {**FACT_TRIPS.fields, **TRACT_FIELDS, "extra_fields": STRING_MAP},
    ("trip_id",),
    "trip_date",
)

_ACTIVITY_MEASURES = {
    "total_trips": LONG,
    "active_taxis": LONG,
    "total_revenue": MONEY_TOTAL,
    "total_fare": MONEY_TOTAL,
    "total_tips": MONEY_TOTAL,
    "total_tolls": MONEY_TOTAL,
    "total_extras": MONEY_TOTAL,
}

DAILY_KPIS = TableSpec(
    "daily_kpis",
    {
        "trip_date": DATE,
        **_ACTIVITY_MEASURES,
        "total_trip_miles": DOUBLE,
        "total_trip_seconds": LONG,
        "outlier_count": LONG,
    },
    ("trip_date",),
    "trip_date",
    calendar_sized=True,
)

HOURLY_KPIS = TableSpec(
    "hourly_kpis",
    {
        "trip_date": DATE,
        "trip_hour": INT,
        "trip_weekday": INT,
        **_ACTIVITY_MEASURES,
        "total_trip_seconds": LONG,
        "total_trip_miles": DOUBLE,
    },
    ("trip_date", "trip_hour"),
    "trip_date",
    calendar_sized=True,
)

ZONE_KPIS = TableSpec(
    "zone_kpis",
    {
        "pickup_community_area": INT,
        "dropoff_community_area": INT,
        "total_trips": LONG,
        "active_taxis": LONG,
        "total_revenue": MONEY_TOTAL,
        "total_fare": MONEY_TOTAL,
        "total_trip_miles": DOUBLE,
    },
    ROUTE_COLUMNS,
)

ZONE_COORDS = TableSpec(
    "zone_coords",
    {"community_area": INT, "avg_latitude": DOUBLE, "avg_longitude": DOUBLE},
    ("community_area",),
)

# State tables needed to update the two zone marts incrementally.
ROUTE_TAXIS = TableSpec(
    "route_taxis",
    {**dict.fromkeys(ROUTE_COLUMNS, INT), "taxi_id": STRING},
    (*ROUTE_COLUMNS, "taxi_id"),
)
ZONE_POINT_SUMS = TableSpec(
    "zone_point_sums",
    {"community_area": INT, "points": LONG, "latitudes": DOUBLE, "longitudes": DOUBLE},
    ("community_area",),
)

PAYMENT_KPIS = TableSpec(
    "payment_kpis",
    {
        "trip_date": DATE,
        "payment_type": STRING,
        "company": STRING,
        "total_trips": LONG,
        "total_revenue": MONEY_TOTAL,
        "total_tips": MONEY_TOTAL,
        "total_fare": MONEY_TOTAL,
    },
    ("trip_date", "payment_type", "company"),
    "trip_date",
)
