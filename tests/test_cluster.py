"""Tests for the checkpoint directory, physical plans of large scans, and distributed sums."""

from __future__ import annotations

import gc
from unittest.mock import Mock

import numpy as np
import pytest

from blotter.cluster import get_checkpoint_dir, ship_library, ensure_min_partitions
from blotter.models.training import total
from blotter.operators.sampling import with_holdout
from blotter.plans import exploration, maps, preparation
from blotter.sources.csv_files import deduplicate_lines
from blotter.sources.inputs import load
from tests.tables import get_executed_plan


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn", None))
    session = make_mock_session("yarn", "hdfs:///shared")
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_predicate_pushdown_and_column_pruning(spark, town_dir):
    plan = get_executed_plan(maps.chosen_categories_map_points(spark, town_dir))
    assert (
        "In(category" in plan
        and "struct<id:bigint,category:string,x:double,y:double>" in plan
    )
    assert "description" not in get_executed_plan(
        exploration.daily_context_counts(spark, town_dir)
    )


def test_holdout_split_and_encoding_do_not_shuffle_incidents(spark, town_dir):
    assert "Exchange" not in get_executed_plan(
        with_holdout(load(spark, town_dir, "incidents"))
    )
    assert "Exchange" not in get_executed_plan(
        preparation.onehot_design(spark, town_dir)
    )


def test_lines_are_deduplicated_and_sorted_in_one_shuffle(spark, town_dir):
    assert (
        get_executed_plan(
            deduplicate_lines(load(spark, town_dir, "incident_lines"))
        ).count("Exchange")
        == 1
    )


def test_repartitions_only_when_partition_count_is_low(spark):
    df = spark.range(10, numPartitions=spark.sparkContext.defaultParallelism + 1)
    assert ensure_min_partitions(df) is df and "Exchange" in get_executed_plan(
        ensure_min_partitions(df.coalesce(1))
    )


def test_total_freezes_gc_on_workers_but_not_driver(spark):
    ship_library(spark)
    rdd = spark.sparkContext.parallelize(range(4), 4)
    driver_freeze_count = gc.get_freeze_count()
    assert total(rdd, lambda part: (part, int(gc.get_freeze_count() > 0))) == [6, 4]
    assert gc.get_freeze_count() == driver_freeze_count


def test_large_sum_is_reduced_in_order_and_collected_once(spark, collected_bytes):
    def make_gradient(seed: int) -> np.ndarray:
        return np.random.default_rng(seed).normal(size=50_000)

    ship_library(spark)
    actual = total(spark.sparkContext.parallelize(range(10), 12), make_gradient)
    np.testing.assert_array_equal(actual, sum(map(make_gradient, range(10))))
    assert sum(collected_bytes) < 1.1 * actual.nbytes
