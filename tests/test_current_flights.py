"""The table of current flights, kept by merging extract files one by one."""

from __future__ import annotations
from tarmac.sources.current_flights import current_flights, merge_extracts
from tarmac.sources.tables import FLIGHT_SCHEMA


def test_a_merge_rewrites_only_the_months_it_touches(spark, scratch_dir):
    def flight(month, delay, file):
        row = dict.fromkeys(FLIGHT_SCHEMA.names) | {"year": 2008, "month": month, "arr_delay": delay, "source_file": file}
        return tuple(row.values())

    old = [flight(m, 5, "a.csv") for m in (1, 2, None)]
    folder = f"{scratch_dir}/store"
    assert current_flights(spark, folder).count() == 0
    merge_extracts(spark, spark.createDataFrame(old, FLIGHT_SCHEMA), folder)
    untouched = set(current_flights(spark, folder).where("month = 1").inputFiles())
    merge_extracts(spark, spark.createDataFrame([flight(2, 7, "b.csv"), flight(2, None, "b.csv")], FLIGHT_SCHEMA), folder)
    written = spark.read.parquet(f"{folder}/flights").select("refresh", "month").distinct()
    assert sorted(written.groupBy("refresh").count().select("count").collect()) == [(1,), (3,)]
    assert untouched & set(current_flights(spark, folder).inputFiles())
    assert {(r.month, r.arr_delay) for r in current_flights(spark, folder).collect()} == {(1, 5), (None, 5), (2, 7), (2, None)}
    log = spark.read.parquet(f"{folder}/corrections").select("column_name", "previous_file", "old_values", "new_values")
    assert [tuple(r) for r in log.collect()] == [("arr_delay", "a.csv", ["5"], ["7"])]


def test_a_late_report_leaves_the_stored_flights_of_its_month_alone(spark, scratch_dir):
    def flights(numbers, delay, file):
        row = dict.fromkeys(FLIGHT_SCHEMA.names) | {"year": 2008, "month": 1, "arr_delay": delay, "source_file": file}
        return [tuple((row | {"flight_number": str(n)}).values()) for n in numbers]

    folder = f"{scratch_dir}/store"
    for numbers, delay, file in [(range(50), 1, "a.csv"), ([7], 2, "b.csv"), ([7, 8], 3, "c.csv")]:
        merge_extracts(spark, spark.createDataFrame(flights(numbers, delay, file), FLIGHT_SCHEMA), folder)
    assert spark.read.parquet(f"{folder}/flights").count() == 50 + 1 + 2
    found = {r.flight_number: r.arr_delay for r in current_flights(spark, folder).collect()}
    assert found == {str(n): 3 if n in (7, 8) else 1 for n in range(50)}
    log = spark.read.parquet(f"{folder}/corrections").select("flight_number", "previous_file", "old_values", "new_values")
    assert sorted(tuple(r) for r in log.collect()) == [
        ("7", "a.csv", ["1"], ["2"]), ("7", "b.csv", ["2"], ["3"]), ("8", "a.csv", ["1"], ["3"])]
