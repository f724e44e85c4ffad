"""Tests that sliced windows match standard windows and split large groups across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc
from lensgraft.operators.ordering import OrderedGroups

GROUP_COLUMNS = ["team", "shift"]


def reference_window(descending=False):
    return Window.partitionBy(*GROUP_COLUMNS).orderBy(
        desc("key") if descending else asc("key")
    )


@pytest.fixture
def rows(spark):
    """Return skewed data: a hot key with a third of the rows, a large null-key group, and many small groups."""
    return spark.range(900).selectExpr(
        "case id % 3 when 0 then 'hot' when 1 then string(id div 9) end as team",
        "if(id % 3 = 2, null, 1) as shift",
        "concat(id * 7919 % 1000, 'é') as key",
        "id % 5 as amount",
        "if(id % 97 = 0, repeat('x', int(id)), null) as note",
    )


def test_skewed_group_is_split_with_default_limits(spark):
    df = spark.range(1_500_000).selectExpr(
        "if(id % 3 = 0, -1, id div 100) as team", "exp(-id / 1e4) as key"
    )
    groups = OrderedGroups.cut(df, ["team"], "key")
    assert (
        groups.rows.groupBy(*groups.parts).count().agg(F.max("count")).first()[0]
        < 50_000
    )
