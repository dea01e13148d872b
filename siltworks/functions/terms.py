"""Normalization of free-text search terms in lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def normalize_search_terms(requests_df: DataFrame, *kinds: str) -> DataFrame:
    """Return `request_id`, `kind` and the trimmed, lowercased `term`, dropping blank terms."""
    return (
        requests_df.where(col("kind").isin(*kinds))
        .selectExpr("request_id", "kind", "lower(trim(term)) AS term")
        .where("term <> ''")
    )
