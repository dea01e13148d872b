"""Test parameter averaging of models trained independently in Spark tasks."""

from __future__ import annotations

import numpy as np
import pytest

from siltworks.llm.tasks import run_parameter_mixing_step
from tests.support import settings


def test_models_are_weighted_by_example_count_across_batches(spark):
    def train_partition(parameters: np.ndarray, batches) -> int:
        n_examples = sum(map(len, batches))
        parameters += n_examples
        return n_examples

    # Five tasks, with 0 to 4 rows.
    df = (
        spark.range(0, 25, 1, 5)
        .where("id % 5 < id DIV 5")
        .selectExpr("string(id) AS text")
    )
    initial_parameters = np.arange(3_000, dtype=np.float32)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        averaged_parameters = run_parameter_mixing_step(
            df, initial_parameters, train_partition
        )
    assert averaged_parameters == pytest.approx(
        initial_parameters + (1 + 4 + 9 + 16) / 10
    )
