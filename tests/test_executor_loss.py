"""Tests that job results are unchanged when an executor's shuffle output and cached blocks are lost mid-run."""

import threading
from contextlib import contextmanager

import pytest

from tabweave.plans import instance_graphs, preparation, stored_graph
from tests.support import assert_same_table, run_sql, disable_partition_coalescing
from tests.test_jobs_match_sql import JOBS_AND_SQL

STAGES_BETWEEN_LOSSES = 7


@contextmanager
def losing_executor_state(spark):
    """Simulate executor loss by dropping shuffle output and cached RDDs every few stages.

    Yields the list of stage ids at which a loss was injected.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    loss_stage_ids = []
    spark_env = jvm_context.env()

    def inject_executor_loss():
        while not stop_event.wait(0.01):
            stage_id = max(
                spark.sparkContext.statusTracker().getActiveStageIds(), default=None
            )
            if stage_id is not None and (
                not loss_stage_ids
                or stage_id >= loss_stage_ids[-1] + STAGES_BETWEEN_LOSSES
            ):
                loss_stage_ids.append(stage_id)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_info in jvm_context.getRDDStorageInfo():
                    spark_env.blockManager().master().removeRdd(rdd_info.id(), False)

    fault_injector = threading.Thread(target=inject_executor_loss)
    fault_injector.start()
    try:
        yield loss_stage_ids
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "job",
    [
        preparation.outlier_bounds,
        stored_graph.node_features,
        stored_graph.importance_degree,
        stored_graph.component_metrics,
        instance_graphs.instance_clusters,
        instance_graphs.nearest_neighbour_graph,
    ],
    ids=lambda job: job.__name__,
)
def test_job_recovers_from_executor_loss(spark, data_dir, job):
    with disable_partition_coalescing(spark), losing_executor_state(
        spark
    ) as loss_stage_ids:
        result = job(spark, data_dir).toArrow()

    assert loss_stage_ids
    assert_same_table(result, run_sql(data_dir, JOBS_AND_SQL[job]))
