"""Text export round trip: the file parsed with the table's types gives the table back."""

import datetime as dt
from decimal import Decimal

from starforge.sources.csv import read_csv_text, read_csv_typed, write_csv

SCHEMA = "id bigint, s string, d date, b boolean, x decimal(18,6), g array<string>, m string"


def test_round_trip_keeps_nulls_blanks_quotes_and_arrays(spark, work_dir):
    # Odd text made up for the test: commas, quotes, line breaks, padding, empty strings.
    rows = [
        (1, 'a, "quoted"\nline', dt.date(2021, 1, 1), True, Decimal("4.5"), ["Drama", None], "May      "),
        (2, "", None, None, None, None, "September"),
        (3, None, dt.date(1979, 9, 26), False, Decimal("0.000001"), [], " lead"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = f"{work_dir}/out"
    write_csv(df, path)
    back = read_csv_typed(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    text = {r.id: r for r in read_csv_text(spark, path, df.columns).collect()}
    assert text["1"].x == "4.500000" and text["1"].g == '["Drama",null]'
    assert text["2"].s == "" and text["3"].s is None and text["2"].d is None
    assert text["1"].m == "May      " and text["1"].b == "true"


def test_long_tables_are_exported_in_files_of_bounded_length(spark, work_dir):
    df = spark.range(250_001).coalesce(1)
    write_csv(df, f"{work_dir}/out")
    text = read_csv_text(spark, f"{work_dir}/out", ["id"])
    assert len(text.inputFiles()) == 2 and text.distinct().count() == 250_001
    write_csv(df, f"{work_dir}/single", single_file=True)
    assert len(read_csv_text(spark, f"{work_dir}/single", ["id"]).inputFiles()) == 1
