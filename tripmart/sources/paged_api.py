"""A Spark data source for the paginated HTTP API that downloads days in parallel.

The endpoint takes ``$where``, ``$order``, ``$limit`` and ``$offset`` parameters and returns a
JSON array of records. A trip published during the download shifts all later offsets. Each day is
therefore paginated sequentially by one task, so a shift can duplicate a record but never skip one.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from urllib.parse import urlencode
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from tripmart.operators.materialize import materialize
from tripmart.settings import PAGE_SIZE
from tripmart.sources.pages import raw_records, split_pages

# Per-request timeout and maximum number of concurrent requests.
TIMEOUT_SECONDS = 60
CONNECTIONS = 16

# Size of the page number range reserved for each day of the window, in chronological order.
PAGES_PER_DAY = 1_000_000

_DAY = timedelta(days=1)


class SourceError(RuntimeError):
    """Raised when the API response is not a JSON array of records."""


class PagedApiSource(DataSource):
    """``spark.read.format("paged_api")``: one row per page, with the raw response body.

    Options: ``url``; ``start`` and ``end`` as ISO timestamps; ``page_size``; ``timeout`` in
    seconds; and ``connections``, the maximum number of concurrent requests.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return "page_no long, body string, records long"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _PageReader(
            fetch=self.fetch,
            url=self.options["url"],
            start=datetime.fromisoformat(self.options["start"]),
            end=datetime.fromisoformat(self.options["end"]),
            page_size=int(self.options.get("page_size", PAGE_SIZE)),
            timeout=float(self.options.get("timeout", TIMEOUT_SECONDS)),
            connections=int(self.options.get("connections", CONNECTIONS)),
        )

    @staticmethod
    def fetch(url: str, timeout: float) -> str:
        """Fetch a URL, raising on an HTTP error. Override to add credentials or a proxy."""
        with urlopen(url, timeout=timeout) as response:
            return response.read().decode()


@dataclass
class _PageReader(DataSourceReader):
    fetch: Callable[[str, float], str]
    url: str
    start: datetime
    end: datetime
    page_size: int
    timeout: float
    connections: int

    def partitions(self) -> list[InputPartition]:
        """Assign days round-robin: partition k of n reads days k, k + n, k + 2n, and so on."""
        num_days = (self.end - self.start) // _DAY + 1
        num_tasks = max(1, min(num_days, self.connections))
        return [InputPartition(range(i, num_days, num_tasks)) for i in range(num_tasks)]

    def read(self, partition: InputPartition) -> Iterator[tuple[int, str, int]]:
        for day_index in partition.value:
            yield from self._read_day(day_index)

    def _read_day(self, day_index: int) -> Iterator[tuple[int, str, int]]:
        day_start = self.start + day_index * _DAY
        day_end = min(day_start + _DAY, self.end + timedelta.resolution)
        bounds = (f">= '{day_start:%FT%T.%f}'", f"< '{day_end:%FT%T.%f}'")
        for page_index in range(PAGES_PER_DAY):
            body, records = self._request(
                where=" and ".join(f"trip_start_timestamp {bound}" for bound in bounds),
                order="trip_start_timestamp, trip_id",
                limit=self.page_size,
                offset=page_index * self.page_size,
            )
            if records:
                yield day_index * PAGES_PER_DAY + page_index + 1, body, len(records)
            if len(records) < self.page_size:
                return
        raise SourceError(
            f"{self.url} has too many pages from {day_start} on; raise the page size"
        )

    def _request(self, **clauses: str | int) -> tuple[str, list[dict]]:
        params = {f"${name}": value for name, value in clauses.items()}
        body = self.fetch(f"{self.url}?{urlencode(params)}", self.timeout)
        try:
            records = json.loads(body)
        except ValueError as error:
            raise SourceError(f"{self.url} sent broken JSON for {clauses}") from error
        if not isinstance(records, list):
            raise SourceError(f"{self.url} answered {records!r} for {clauses}")
        return body, records


@dataclass(frozen=True)
class ApiFeed:
    """A ``Feed`` backed by the paginated HTTP API."""

    spark: SparkSession
    url: str
    connections: int = CONNECTIONS
    source: type[PagedApiSource] = PagedApiSource

    def records(self, start: datetime, end: datetime) -> DataFrame:
        # Materialize so that later actions don't repeat the download or see changed source data.
        pages_df = materialize(
            self._download(start, end, PAGE_SIZE).select("page_no", "body")
        )
        id_expr = f"(page_no - 1) * {PAGE_SIZE} + position AS record_id"
        return raw_records(split_pages(pages_df.repartition("page_no"))).selectExpr(
            id_expr, "*"
        )

    def pages(self, start: datetime, end: datetime, page_size: int) -> DataFrame:
        pages_df = self._download(start, end, page_size)
        return pages_df.selectExpr(
            "page_no", "1 AS position", "body AS text", "records"
        )

    def _download(self, start: datetime, end: datetime, page_size: int) -> DataFrame:
        self.spark.dataSource.register(self.source)
        return self.spark.read.load(
            format=self.source.name(),
            url=self.url,
            start=start.isoformat(),
            end=end.isoformat(),
            page_size=page_size,
            connections=self.connections,
        )
