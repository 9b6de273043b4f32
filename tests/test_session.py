from types import SimpleNamespace

import pytest

from ingot.session import (
    UNKNOWN_SIZE,
    checkpoint,
    new_scratch_folder,
    get_shared_folder,
    run_concurrently,
    apply_default_settings,
)


def test_defaults_do_not_override_user_settings(spark, configure):
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "9"})
    assert (
        apply_default_settings(spark).conf.get(
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
        )
        == "9"
    )


def test_checkpoints_and_scratch_data_use_shared_folder(spark):
    assert checkpoint(spark.range(3)).count() == 3
    assert new_scratch_folder(spark).startswith(get_shared_folder(spark))
    assert get_shared_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_concurrent_steps_inherit_scheduler_pool(spark):
    sc = spark.sparkContext
    pool_key = "spark.scheduler.pool"
    sc.setLocalProperty(pool_key, "loads")
    try:
        assert (
            run_concurrently(spark, [lambda: sc.getLocalProperty(pool_key)] * 2)
            == ["loads"] * 2
        )
    finally:
        sc.setLocalProperty(pool_key, None)


def test_size_estimates_stay_bounded_in_iterative_joins(spark):
    df = spark.range(10)
    for _ in range(4):
        df = checkpoint(df.join(df, "id").join(df, "id"))
        assert (
            df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
            <= UNKNOWN_SIZE
        )
    assert sorted(row.id for row in df.collect()) == list(range(10))
