"""Test scoped cleanup of scratch tables."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from siltworks.llm.scratch import ScratchTable, scratch_scope


def exists(df: DataFrame) -> bool:
    return Path(urlparse(df.inputFiles()[0]).path).exists()


def test_scope_cleans_up_only_its_own_tables_even_on_error(spark):
    table = ScratchTable(spark, "result")
    with pytest.raises(TimeoutError), scratch_scope():
        outer_df = ScratchTable(spark, "working").write(spark.range(3))
        with scratch_scope():
            inner_df = ScratchTable(spark, "inner").write(outer_df)
        assert exists(outer_df) and not exists(inner_df)
        result_df = table.write(outer_df)
        raise TimeoutError
    assert not exists(outer_df) and result_df.count() == 3
