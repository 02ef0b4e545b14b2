"""Test that Python workers hold only a few megabytes of pages, regardless of partition size."""

from tripmart.sources import pages


def test_unpack_archive_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    original_write = pages._write_in_task

    def check_batch_size(batch):
        if batch.nbytes > 4 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        pages,
        "_write_in_task",
        lambda uri, batches: original_write(uri, map(check_batch_size, batches)),
    )
    archive_df = spark.range(0, 200, 1, 1).selectExpr(
        "id AS page_no", "repeat(' ', 100000) AS body"
    )

    pages.unpack_archive(archive_df, str(tmp_path))

    assert [path.stat().st_size for path in tmp_path.glob("page_*")] == [100_000] * 200
