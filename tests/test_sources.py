"""Landing-zone layouts and catalog registration."""

import datetime as dt
import json

from chartlake.operators import keys
from chartlake.sources import  tables


def test_rows_are_dealt_out_before_their_copies_are_counted(spark, small_dir):
    plan = keys.row_copies(tables.stage_rows(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_count") < plan.index("Exchange ") and plan.count("Exchange ") == 1
