"""Keying, merging and stage upkeep match their SQL statements."""

import pytest

from chartlake.plans import loads
from tests.conftest import assert_same_rows

CASES = [
    (loads.create_history, loads.CREATE_HISTORY_SQL),
    (loads.merge_history, loads.MERGE_HISTORY_SQL),
    (loads.merge_matched_rows, loads.MERGE_MATCHED_ROWS_SQL),
    (loads.stage_history_reconciliation, loads.STAGE_HISTORY_RECONCILIATION_SQL),
    (loads.stage_replay_audit, loads.STAGE_REPLAY_AUDIT_SQL),
    (loads.dedupe_stage_rows, loads.DEDUPE_STAGE_ROWS_SQL),
    (loads.register_and_repair_stage, loads.REGISTER_AND_REPAIR_STAGE_SQL),
    (loads.drop_stage_day, loads.DROP_STAGE_DAY_SQL),
    (loads.keyed_stage_view, loads.KEYED_STAGE_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_replays_are_audited_where_their_rows_were_dealt(spark, small_dir):
    plan = loads.stage_replay_audit(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # One exchange of the rows, and one of each snapshot's counts.
    assert plan.count("Exchange ") == 2 and plan.rindex("partial_count") < plan.rindex("Exchange ")
