"""Every query of the library by name, for the command line and the tests."""

from __future__ import annotations

from coverlake.plans import checks, claims, coverage, etl, feeds, reports, roster, sketches, warehouse, workforce
from coverlake.streaming import claims as stream_claims
from coverlake.streaming import roster as stream_roster

QUERIES = {
    "plan_gaps": coverage.plan_gaps,
    "interval_gaps": coverage.interval_gaps,
    "plan_stitch": coverage.plan_stitch,
    "plan_segments": coverage.plan_segments,
    "plan_overlaps": coverage.plan_overlaps,
    "invalid_plans": coverage.invalid_plans,
    "plan_coverage_summary": coverage.plan_coverage_summary,
    "carrier_coverage_share": coverage.carrier_coverage_share,
    "carrier_switches": coverage.carrier_switches,
    "fct_plans": coverage.fct_plans,
    "claim_spikes": claims.claim_spikes,
    "claim_daily_totals": claims.claim_daily_totals,
    "claim_rolling_totals": claims.claim_rolling_totals,
    "claim_spikes_full_history": claims.claim_spikes_full_history,
    "current_claims": claims.current_claims,
    "claim_spikes_current": claims.claim_spikes_current,
    "monthly_claim_costs": claims.monthly_claim_costs,
    "fct_claims": claims.fct_claims,
    "claim_id_duplicates": claims.claim_id_duplicates,
    "batch_comparison": claims.batch_comparison,
    "daily_volume_anomaly": claims.daily_volume_anomaly,
    "claim_lateness": claims.claim_lateness,
    "partition_skew_report": claims.partition_skew_report,
    "join_fanout_check": claims.join_fanout_check,
    "claims_without_coverage": claims.claims_without_coverage,
    "claims_by_carrier": claims.claims_by_carrier,
    "roster_mismatch": reports.roster_mismatch,
    "roster_mismatch_contiguous": reports.roster_mismatch_contiguous,
    "benefits_reports": reports.benefits_reports,
    "employee_etl": etl.employee_etl,
    "employee_validation_errors": etl.employee_validation_errors,
    "employee_etl_strict": etl.employee_etl_strict,
    "title_fill": etl.title_fill,
    "ein_backfill": etl.ein_backfill,
    "company_enrichment": etl.company_enrichment,
    "table_preview": etl.table_preview,
    "clean_table_profile": etl.clean_table_profile,
    "source_marks": etl.source_marks,
    "validation_summary": etl.validation_summary,
    "employee_etl_incremental": etl.employee_etl_incremental,
    "employee_etl_lookback": etl.employee_etl_lookback,
    "employee_etl_keyed_merge": etl.employee_etl_keyed_merge,
    "etl_run_metrics": etl.etl_run_metrics,
    "late_rows_lost": etl.late_rows_lost,
    "etl_restart_recovery": etl.etl_restart_recovery,
    "employee_dedupe": roster.employee_dedupe,
    "employee_upsert": roster.employee_upsert,
    "notes_fields": roster.notes_fields,
    "employee_standardize": roster.employee_standardize,
    "domain_mismatch": roster.domain_mismatch,
    "employee_history": roster.employee_history,
    "employee_identity_clusters": roster.employee_identity_clusters,
    "fct_employees": roster.fct_employees,
    "roster_mismatch_repaired": roster.roster_mismatch_repaired,
    "employer_dimension": roster.employer_dimension,
    "enrichment_failures": roster.enrichment_failures,
    "coverage_at_hire": roster.coverage_at_hire,
    "notes_field_catalog": roster.notes_field_catalog,
    "claims_per_covered_member": roster.claims_per_covered_member,
    "covered_member_months": roster.covered_member_months,
    "monthly_headcount": workforce.monthly_headcount,
    "retention_curve": workforce.retention_curve,
    "member_eligibility": workforce.member_eligibility,
    "annual_cost_drivers": workforce.annual_cost_drivers,
    "open_roster_errors": workforce.open_roster_errors,
    "coverage_lapses": coverage.coverage_lapses,
    "claims_to_reprocess": claims.claims_to_reprocess,
    "roster_mismatch_causes": roster.roster_mismatch_causes,
    "industry_cost_benchmark": roster.industry_cost_benchmark,
    "warehouse_build": warehouse.warehouse_build,
    "null_counts": checks.null_counts,
    "exact_duplicate_rows": checks.exact_duplicate_rows,
    "orphan_eins": checks.orphan_eins,
    "freshness_check": checks.freshness_check,
    "company_benefits_summary": checks.company_benefits_summary,
    "feed_file_audit": feeds.feed_file_audit,
    "claims_feed_load": feeds.claims_feed_load,
    "plans_feed_load": feeds.plans_feed_load,
    "employees_feed_load": feeds.employees_feed_load,
    "quarantined_feed_rows": feeds.quarantined_feed_rows,
    "header_normalize": feeds.header_normalize,
    "type_inference": feeds.type_inference,
    "approx_claim_quantiles": sketches.approx_claim_quantiles,
    "approx_distinct_emails": sketches.approx_distinct_emails,
    "heavy_hitter_companies": sketches.heavy_hitter_companies,
    "claims_sample": sketches.claims_sample,
    "claim_cost_forecast": sketches.claim_cost_forecast,
    "claim_anomaly_scores": sketches.claim_anomaly_scores,
    "employer_prediction": sketches.employer_prediction,
    "streaming_claim_daily_totals": stream_claims.streaming_claim_daily_totals,
    "streaming_current_claims": stream_claims.streaming_current_claims,
    "streaming_load_counts": stream_claims.streaming_load_counts,
    "streaming_spike_alerts": stream_claims.streaming_spike_alerts,
    "streaming_employee_ingest": stream_roster.streaming_employee_ingest,
}
