"""SQL temp views that refresh when their source tables change.

Every load changes a stored table's list of folders, but a view captures a fixed list. Each view's
definition is therefore saved and re-evaluated after a commit to one of its source tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from threading import RLock
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from siltworks.schemas import Table
from siltworks.sources.files import HadoopFolder

logger = logging.getLogger(__name__)

ViewDefinition = Callable[[SparkSession], DataFrame]


class _RegisteredView(NamedTuple):
    define: ViewDefinition
    follows: set[str]


_views: WeakKeyDictionary[SparkSession, dict[str, _RegisteredView]] = (
    WeakKeyDictionary()
)
_lock = RLock()


def register_view(
    spark: SparkSession,
    name: str,
    define: ViewDefinition,
    warehouse: str,
    *follows: Table,
) -> DataFrame:
    """Register a temp view and return its current DataFrame.

    The view is refreshed after each commit to a table set whose main table is in `follows`.
    """
    source_uris = {
        HadoopFolder(spark, f"{warehouse}/{table.name}").uri for table in follows
    }
    with _lock:
        df = define(spark)
        df.createOrReplaceTempView(name)
        _views.setdefault(spark, {})[name] = _RegisteredView(define, source_uris)
    return df


def refresh_views(table_set_folder: HadoopFolder | None = None) -> None:
    """Refresh the views that depend on the given table set, or all views by default.

    Commits in this process call this automatically. Call it to pick up another process's commits.
    Dropped views are not recreated. A failed refresh leaves the view stale without failing the load.
    """
    with _lock:
        for spark, views in list(_views.items()):
            for name, view in views.items():
                if table_set_folder is None or table_set_folder.uri in view.follows:
                    _refresh_view(spark, name, view)


def _refresh_view(spark: SparkSession, name: str, view: _RegisteredView) -> None:
    try:
        if spark.catalog.tableExists(name):
            view.define(spark).createOrReplaceTempView(name)
    except Exception:
        logger.exception("the view %s could not be brought up to date", name)
