"""Data quality audits of raw landed pages, to be run before staging."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.measures import total
from tripmart.functions.sql import alias_exprs, null_safe_isin
from tripmart.operators.materialize import measure
from tripmart.schemas import DECLARED_FIELDS
from tripmart.sources.feed import VALID_START
from tripmart.sources.inputs import read_page_archive
from tripmart.sources.pages import split_pages, with_entries, with_fields


def audit_pages(pages: DataFrame) -> DataFrame:
    """Report each page's size, time range, parse status, and null and duplicate ID counts."""
    raw_records = split_pages(
        pages.selectExpr("*", "bigint(octet_length(body)) AS body_bytes")
    )
    records = with_fields(raw_records, "trip_id", "trip_start_timestamp").select(
        "*", *alias_exprs(page="page_no", trip="trip_id", start=VALID_START)
    )
    # Grouping sets aggregate by page and by trip while parsing the pages only once. Each trip is
    # attributed to the first page that contains it; all other records with an ID are duplicates.
    partial_aggs = records.groupingSets([["page"], ["trip"]], "page", "trip").agg(
        *alias_exprs(
            page_no="min(page_no)",
            readable="max(readable)",
            body_bytes="max(body_bytes)",
            records="count(position)",
            ids="count(trip_id)",
            first_start="min(start)",
            last_start="max(start)",
        )
    )

    def build_page_metric(expr: str) -> str:
        return f"max({expr}) FILTER (WHERE page IS NOT NULL)"

    return partial_aggs.groupBy("page_no").agg(
        *alias_exprs(
            readable=build_page_metric("readable"),
            body_bytes=build_page_metric("body_bytes"),
            record_count=build_page_metric("records"),
            null_ids=build_page_metric("records - ids"),
            repeated_records=f"{build_page_metric('ids')} - count(trip)",
            first_start=build_page_metric("first_start"),
            last_start=build_page_metric("last_start"),
        )
    )


def build_field_inventory(pages: DataFrame) -> DataFrame:
    """Report non-null, null and missing counts and page coverage for each top-level field."""
    # Append one null key per record, so the null group holds the total record count.
    entries = with_entries(split_pages(pages)).selectExpr(
        "page_no",
        "explode(array_append(transform(array_distinct(map_keys(entries)), "
        "key -> struct(key, entries[key] IS NOT NULL AS filled)), NULL)) AS entry",
    )
    field_stats = entries.groupBy(*alias_exprs(field_name="entry.key")).agg(
        *alias_exprs(
            present="count(*)",
            filled_records="count_if(entry.filled)",
            page_count="count(DISTINCT page_no)",
            first_page="min(page_no)",
            last_page="max(page_no)",
        )
    )
    measured = measure(field_stats, records=total("if(field_name IS NULL, present, 0)"))
    return measured.rows.filter("field_name IS NOT NULL").selectExpr(
        "field_name",
        f"{null_safe_isin('field_name', DECLARED_FIELDS)} AS declared",
        "filled_records",
        "present - filled_records AS null_records",
        f"{measured.figures['records']} - present AS absent_records",
        "page_count",
        "first_page",
        "last_page",
    )


def raw_page_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit landed pages to identify malformed, empty or overlapping ones that need refetching."""
    return audit_pages(read_page_archive(spark, data_dir))


def raw_field_inventory_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields observed in the source records, to detect schema drift."""
    return build_field_inventory(read_page_archive(spark, data_dir))
