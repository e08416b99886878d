"""Key-range extracts and validated ingest keep their laws."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starforge.sources.catalog import read_table
from starforge.sources.ingest import classify_rows, ingest_sources
from starforge.sources.jdbc import range_predicates, read_ranges
from starforge.sources.schemas import PRIMARY_KEYS


@pytest.mark.parametrize("parts", [1, 3, 8, 50])
def test_key_ranges_cover_every_row_once(spark, data_dir, parts):
    subs = read_table(spark, str(data_dir / "odd"), "subscriptions")
    split = read_ranges(subs, "subscription_id", parts)
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, subs.collect()))


def test_range_predicates_put_nulls_in_the_first_range():
    preds = range_predicates("k", 1, 10, 3)
    assert len(preds) == 3 and "IS NULL" in preds[0]
    assert all("IS NULL" not in p for p in preds[1:])
    assert range_predicates("k", None, None, 4) == ["k IS NULL OR k IS NOT NULL"]


def test_second_ingest_over_kept_rows_changes_nothing(spark, data_dir, work_dir):
    counts = {r.table_name: r for r in ingest_sources(spark, str(data_dir / "odd"), work_dir).collect()}
    assert counts["diary_entries"].copies_dropped > 0
    for table, key in PRIMARY_KEYS.items():
        kept = spark.read.parquet(f"{work_dir}/validated/{table}")
        again = classify_rows(kept, list(key), table == "subscriptions")
        summary = again.agg(
            F.sum(F.col("_copies") - 1).alias("dropped"),
            F.count_if(F.col("_reason").isNotNull()).alias("bad"),
        ).first()
        assert (summary.dropped or 0) == 0 and summary.bad == 0, table
        assert kept.count() == counts[table].rows_kept


def test_rows_that_differ_only_in_where_they_hold_null_conflict(spark):
    rows = [(1, "a", None), (1, None, "a"), (2, "b", "b"), (2, "b", "b"), (None, "c", "c")]
    got = classify_rows(spark.createDataFrame(rows, "id long, x string, y string"), ["id"])
    assert sorted((r.id or 0, r._copies, r._reason or "") for r in got.collect()) == [
        (0, 1, "null_key"), (1, 1, "conflicting_key"), (1, 1, "conflicting_key"), (2, 2, ""),
    ]
