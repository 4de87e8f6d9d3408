"""Physical plan shape: no joins where a window suffices, pruned scans, Python only where intended."""

from coverlake.plans import claims, coverage, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gap_report_is_windows_without_joins(spark, tiny_dir):
    text = plan_text(coverage.plan_gaps(spark, tiny_dir))
    assert "Join" not in text
    assert "Window" in text
    assert "batch_id" not in text.split("ReadSchema")[-1].split("\n")[0]


def test_spike_report_is_one_aggregate_and_range_windows(spark, tiny_dir):
    text = plan_text(claims.claim_spikes(spark, tiny_dir))
    assert "Join" not in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "claim_type" not in scan and "loaded_at" not in scan


def test_filters_reach_the_scan(spark, tiny_dir):
    text = plan_text(claims.claim_daily_totals(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(company_ein), IsNotNull(service_date)]" in text


def test_roster_report_has_no_python(spark, tiny_dir):
    text = plan_text(reports.roster_mismatch(spark, tiny_dir))
    assert "Python" not in text


def test_new_rows_meet_the_store_in_a_broadcast_semi_join(spark, tiny_dir):
    from pyspark.sql import functions as F

    from coverlake.operators.versions import not_stored
    from coverlake.sources.tables import read_table
    claims = read_table(spark, tiny_dir, "claims")
    new = claims.filter(F.col("batch_id") == 1).distinct()
    text = plan_text(not_stored(new, claims.filter(F.col("batch_id") > 1)))
    semi_line = next(line for line in text.splitlines() if "LeftSemi" in line)
    assert "BroadcastHashJoin" in semi_line and "BuildRight" in semi_line
    semi = text[text.index("LeftSemi"):]
    store_side = semi.split("BroadcastExchange")[0]
    assert "Exchange" not in store_side
