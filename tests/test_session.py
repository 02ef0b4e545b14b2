from types import SimpleNamespace

import pytest

from tripmart.session import (
    CHECKPOINT_SETTING,
    run_concurrently,
    scratch_folder,
    ensure_checkpoint_dir,
)


def test_scratch_and_checkpoint_paths_use_configured_directory(spark):
    configured_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert scratch_folder(spark, "job").startswith(f"{configured_dir}/job-")
    assert configured_dir in spark.sparkContext.getCheckpointDir()


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_jobs_finish_even_if_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
