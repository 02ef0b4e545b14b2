"""A star schema of trips, for ad-hoc analysis that the marts don't cover.

Surrogate keys are hashes of the dimension values, so the fact table is keyed without dimension
joins and keys are stable across rebuilds. The low bits of a key resolve hash collisions.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tripmart.functions.sql import explode_records, alias_exprs, record
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import MaterializedFrame, estimate_size_sql
from tripmart.schemas import DATE, FACT_TRIPS, INT, LONG, STRING, TableSpec
from tripmart.session import run_concurrently, scratch_folder
from tripmart.sources.inputs import read_trips
from tripmart.sources.stored_table import StoredTable

HASH_BITS = 55


class IntegrityError(RuntimeError):
    """Raised when a key does not match exactly one row in its dimension."""


@dataclass(frozen=True)
class Dimension:
    """A dimension definition. ``roles`` maps each fact foreign key to its source trip column."""

    name: str
    kind: DataType
    roles: dict[str, str]

    @property
    def spec(self) -> TableSpec:
        return TableSpec(
            f"dim_{self.name}", {"key": LONG, "value": self.kind}, ("key",)
        )


DIMENSIONS = (
    Dimension("taxi", STRING, {"taxi_key": "taxi_id"}),
    Dimension("company", STRING, {"company_key": "company"}),
    Dimension("payment", STRING, {"payment_key": "payment_type"}),
    Dimension(
        "area",
        INT,
        {
            "pickup_area_key": "pickup_community_area",
            "dropoff_area_key": "dropoff_community_area",
        },
    ),
    Dimension("date", DATE, {"date_key": "trip_date"}),
)

_FOREIGN_KEY_FIELDS = {
    key: field for dimension in DIMENSIONS for key, field in dimension.roles.items()
}

KEYED_TRIPS = TableSpec(
    "keyed_trips",
    {
        **dict.fromkeys(_FOREIGN_KEY_FIELDS, LONG),
        **{
            name: dtype
            for name, dtype in FACT_TRIPS.fields.items()
            if name not in _FOREIGN_KEY_FIELDS.values()
        },
    },
    ("trip_id",),
)


class StarSchema:
    """Five dimension tables and the keyed fact table, stored under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, hash_bits: int = HASH_BITS
    ) -> None:
        self.spark = spark
        self.hash_bits = hash_bits
        self.fact = StoredTable(spark, root, KEYED_TRIPS)
        self.dimensions = {d.name: StoredTable(spark, root, d.spec) for d in DIMENSIONS}

    def build(self, trips: DataFrame) -> None:
        """Overwrite all six tables. Raises ``IntegrityError`` if the integrity check fails."""
        jobs = [
            partial(self._write_dimension, dimension, trips) for dimension in DIMENSIONS
        ]
        dim_metrics = dict(zip(self.dimensions, run_concurrently(self.spark, jobs)))

        key_exprs = {}
        for dimension in DIMENSIONS:
            for key, field in dimension.roles.items():
                key_exprs[key] = self._hashed(field)
                if dim_metrics[dimension.name]["displaced"]:
                    members = self.dimensions[dimension.name].read()
                    collisions = members.filter(self._is_displaced).toDF(
                        f"_{key}", field
                    )
                    trips = join_lookup(trips, collisions, [field], "left")
                    key_exprs[key] = f"coalesce(_{key}, {key_exprs[key]})"
        self.fact.replace(
            trips.select("*", *alias_exprs(**key_exprs)), {"dimensions": dim_metrics}
        )
        self.verify()

    def verify(self) -> None:
        """Check referential integrity and that all dimension keys, even unused ones, are unique."""
        foreign_keys = (
            record(dimension=str(index), key=key, members="0")
            for index, dimension in enumerate(DIMENSIONS)
            for key in dimension.roles
        )
        dim_keys = (
            table.read().selectExpr(str(index), "key", "1")
            for index, table in enumerate(self.dimensions.values())
        )
        keys = reduce(
            DataFrame.union,
            dim_keys,
            self.fact.read().select(explode_records(foreign_keys)),
        )
        member_counts = keys.groupBy("dimension", "key").agg(
            *alias_exprs(members="sum(members)")
        )
        if violation := member_counts.filter("members != 1").first():
            name = DIMENSIONS[violation.dimension].name
            raise IntegrityError(
                f"key {violation.key} has {violation.members} members in dimension {name}"
            )

    def resolved(self) -> DataFrame:
        """Return the fact table joined to all its dimensions."""
        trips = self.fact.read()
        dim_metrics = self.fact.snapshot().notes["dimensions"]
        for dimension in DIMENSIONS:
            members = self.dimensions[dimension.name].read()
            metrics = dim_metrics[dimension.name]
            for key, field in dimension.roles.items():
                lookup = MaterializedFrame(
                    members.toDF(key, field), metrics["rows"], metrics["size"]
                )
                trips = join_lookup(trips, lookup, [key])
        return trips

    def _write_dimension(
        self, dimension: Dimension, trips: DataFrame
    ) -> dict[str, int]:
        values = trips.selectExpr(
            f"explode(array({', '.join(dimension.roles.values())})) AS value"
        )
        members = values.union(self.spark.sql("SELECT NULL")).distinct()
        hash_expr = self._hashed("value")
        key_expr = f"{hash_expr} + row_number() OVER (PARTITION BY {hash_expr} ORDER BY value) - 1"
        return self.dimensions[dimension.name].replace(
            members.select("value", *alias_exprs(key=key_expr)),
            displaced=f"count_if({self._is_displaced})",
            size=estimate_size_sql(dimension.spec.schema),
        )

    def _hashed(self, column: str) -> str:
        top_bits = f"shiftrightunsigned(xxhash64({column}), {64 - self.hash_bits})"
        return f"shiftleft({top_bits}, {63 - self.hash_bits})"

    @property
    def _is_displaced(self) -> str:
        return f"key != {self._hashed('value')}"


def star_schema_build_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return each trip's foreign keys with their dimension values."""
    star = StarSchema(spark, scratch_folder(spark, "star"))
    star.build(read_trips(spark, data_dir))
    return star.resolved().selectExpr(
        "trip_id", *_FOREIGN_KEY_FIELDS, *_FOREIGN_KEY_FIELDS.values(), "trip_total"
    )
