"""Compare set-based merges with row-by-row reference implementations."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from siltworks.operators.merge import (
    deduplicate_audited,
    get_new_rows,
    upsert_audited,
    upsert_versioned,
)
from tests.support import at, create_df, values

TARGET_SCHEMA = """key string, value int, first_loaded_at timestamp_ntz, last_updated_at timestamp_ntz,
version int"""
BATCH_SCHEMA = "key string, value int, run_ts timestamp_ntz, upserts int"
AUDITED_SCHEMA = "key string, value int, created_at int, updated_at int, source_id int"

keys = st.sampled_from(["a", "A", " a", "b"])
numbers = st.none() | st.integers(0, 3)
tables = st.dictionaries(
    keys, st.tuples(numbers, st.none() | st.just(at(-1)), st.none(), numbers)
)
batch_strategy = st.lists(st.tuples(keys, numbers, st.integers(1, 3)), max_size=8).map(
    lambda rows: [
        (key, value, at(run), upserts) for run, (key, value, upserts) in enumerate(rows)
    ]
)
fast_settings = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)


def to_sorted_rows(table: dict) -> list[tuple]:
    return [(key, *table[key]) for key in sorted(table)]


@fast_settings
@given(table=tables, batch=batch_strategy)
def test_batch_upsert_matches_sequential_upserts(spark, table, batch):
    target_df = create_df(spark, TARGET_SCHEMA, to_sorted_rows(table))
    for key, value, run_ts, upserts in batch:
        for _ in range(upserts):
            _, first_loaded_at, _, version = table.get(key, (None, run_ts, None, 0))
            table[key] = (
                value,
                first_loaded_at,
                run_ts,
                None if version is None else version + 1,
            )
    merged_df = upsert_versioned(
        target_df, create_df(spark, BATCH_SCHEMA, reversed(batch)), ["key"], ["run_ts"]
    )
    assert values(merged_df.drop("operation")) == to_sorted_rows(table)


@fast_settings
@given(table=tables, batch=batch_strategy, key_bytes=st.none() | st.just(0))
def test_get_new_rows_returns_first_row_per_new_key(spark, table, batch, key_bytes):
    expected = {}
    for key, *row in batch:
        if key not in table:
            expected.setdefault(key, row)
    target_df = create_df(spark, TARGET_SCHEMA, to_sorted_rows(table))
    new_df = get_new_rows(
        target_df,
        create_df(spark, BATCH_SCHEMA, reversed(batch)),
        ["key"],
        ["run_ts"],
        key_bytes,
    )
    assert values(new_df) == to_sorted_rows(expected)


@fast_settings
@given(extracts=st.lists(st.tuples(keys, numbers, numbers, st.booleans()), max_size=10))
def test_audited_upsert_keeps_latest_extract_with_or_without_deduplication(
    spark, extracts
):
    def reference_upsert(rows: list[tuple]) -> dict:
        table = {}
        for key, value, _, time, source_id in sorted(
            rows, key=lambda r: (r[3] is not None, *r[3:])
        ):
            created_at = table.get(key, (None, None))[1]
            table[key] = (
                value,
                time if created_at is None else created_at,
                time,
                source_id,
            )
        return table

    rows = [
        (key, value, time, time, n) for n, (key, value, time, _) in enumerate(extracts)
    ]
    existing_rows = [row for row, (*_, is_stored) in zip(rows, extracts) if is_stored]
    target_df = create_df(
        spark, AUDITED_SCHEMA, to_sorted_rows(reference_upsert(existing_rows))
    )
    batch_df = create_df(
        spark, AUDITED_SCHEMA, [row for row in rows if row not in existing_rows[1:]]
    )
    for source_df in (batch_df, deduplicate_audited(batch_df, ["key"])):
        merged_df = upsert_audited(target_df, source_df, ["key"])
        assert values(merged_df.drop("operation")) == to_sorted_rows(
            reference_upsert(rows)
        )
