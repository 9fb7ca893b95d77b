"""Working tables go when nothing reads them any more."""

import os

import pytest

from brindle import session
from brindle.sources import sinks


def write(spark, df, name):
    path = session.new_output_path(spark, name)
    return sinks.materialize_table(df, path), path.removeprefix("file:")


def test_only_tables_that_the_result_reads_stay(spark):
    with session.work_tables(spark) as outer:
        kept, kept_path = write(spark, spark.range(5), "outer")
        with session.work_tables(spark) as inner:
            first, first_path = write(spark, kept.selectExpr("id + 1 AS id"), "first")
            second, second_path = write(spark, first.where("id > 1"), "second")
            result = inner.only(second.join(kept, "id"))
            assert not os.path.exists(first_path) and os.path.exists(second_path)
        assert sorted(r.id for r in result.collect()) == [2, 3, 4]
        last, last_path = write(spark, result, "last")
        outer.only(last)
        assert [os.path.exists(p) for p in (kept_path, second_path, last_path)] == [False, False, True]
    assert last.count() == 3


def test_an_error_removes_all_tables_of_the_scope(spark):
    _, before = write(spark, spark.range(1), "before")
    with pytest.raises(RuntimeError):
        with session.work_tables(spark):
            _, path = write(spark, spark.range(1), "failed")
            raise RuntimeError("stop")
    assert not os.path.exists(path) and os.path.exists(before)
