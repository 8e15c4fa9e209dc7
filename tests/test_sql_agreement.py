"""Tests comparing every SQL-expressible query with its reference SQL in DuckDB."""

import pytest
from clickrefine.quality import queries as quality
from clickrefine.scratch import stage
from tests.comparison import assert_scalable_plan


def test_plan_check_detects_staged_cross_join(spark, written_plans):
    result = stage(spark.range(2).crossJoin(spark.range(2).toDF("other"))).rows
    with pytest.raises(AssertionError):
        assert_scalable_plan(result, written_plans)
