"""Helpers for generating wide trip rows and measuring shuffle volume."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from pyspark.sql import SparkSession

TRIPS, TAXIS, ID_BYTES = 1000, 20, 4000

# Approximate bytes written by shuffling all wide trips once.
ALL_TRIPS_BYTES = TRIPS * ID_BYTES


def make_long_id(seed: int) -> str:
    """Generate a long synthetic ID that is random enough to resist compression."""
    return Random(seed).randbytes(ID_BYTES // 2).hex()


def make_wide_trips(row_factory: Callable[..., dict], **overrides) -> list[dict]:
    """Generate four days of trips or feed records whose size is dominated by the taxi ID."""
    start_times = (
        datetime(2025, 12, 3) + timedelta(minutes=5 * n) for n in range(TRIPS)
    )
    return [
        row_factory(
            f"t{n}",
            taxi_id=make_long_id(n % TAXIS),
            start=start.isoformat(),
            record_id=n,
            **overrides,
        )
        for n, start in enumerate(start_times)
    ]


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job in a local session and return the total size of the shuffle files it writes."""
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_block_manager.localDirsString()]
    file_sizes = {}

    def poll_shuffle_bytes() -> int:
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size
        return sum(file_sizes.values())

    baseline_bytes = poll_shuffle_bytes()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        # Poll while the job runs, since Spark may delete shuffle files before it finishes.
        while wait([future], timeout=0.1).not_done:
            poll_shuffle_bytes()
        future.result()
    return poll_shuffle_bytes() - baseline_bytes
