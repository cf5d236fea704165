"""Registry of the jobs and reports available from the CLI, in pipeline order."""

from tillroll.plans import (
    approximate,
    cleaning,
    customers,
    deployment,
    drops,
    evaluation,
    exchange,
    experiments,
    preparation,
    profiling,
    refresh,
    release,
    run_records,
    scoring,
    segments,
    totals,
    training,
)
from tillroll.streaming import accuracy, feed, requests, rescoring, retraining, upgrades

JOBS = (
    profiling.profile_raw_extracts,
    profiling.raw_null_profile,
    profiling.quantity_histogram,
    profiling.quantity_boxplot,
    profiling.extract_overlap_audit,
    cleaning.clean_invoice_lines,
    cleaning.cleaning_funnel,
    cleaning.cleaning_summary,
    cleaning.quarantine_rejected_lines,
    cleaning.amount_outlier_threshold,
    cleaning.country_shares,
    cleaning.clean_column_report,
    cleaning.check_clean_table,
    exchange.load_invoice_csv,
    exchange.export_clean_csv,
    exchange.export_features_csv,
    customers.build_customer_features,
    customers.customer_spend_profile,
    customers.customer_monthly_spend,
    customers.high_value_lines,
    customers.customer_rfm_scores,
    customers.rfm_score_summary,
    customers.rfm_by_country,
    segments.customer_segments,
    segments.segment_revenue_report,
    segments.segment_migration,
    segments.monthly_customer_snapshots,
    segments.cancellation_exposure,
    preparation.check_feature_table,
    preparation.target_skew_profile,
    preparation.feature_null_counts,
    preparation.feature_correlations,
    preparation.feature_histograms,
    preparation.training_profile,
    preparation.stratified_split,
    preparation.random_split_and_folds,
    preparation.standardize_features,
    training.train_spend_model,
    training.train_quick_model,
    training.retrain_and_score_requests,
    training.forecast_next_year_spend,
    drops.train_from_csv_drops,
    experiments.cross_validate_model,
    experiments.boosting_error_curve,
    experiments.rank_candidate_features,
    experiments.prune_features_until_stable,
    experiments.tune_forest_settings,
    evaluation.holdout_metrics,
    evaluation.select_and_gate_best,
    evaluation.segment_errors,
    evaluation.holdout_residuals,
    evaluation.residual_histogram,
    evaluation.segment_confusion,
    run_records.gate_model_metrics,
    run_records.check_metrics_records,
    run_records.check_training_profiles,
    run_records.read_metrics_records,
    run_records.read_training_profiles,
    release.release_end_to_end,
    deployment.deploy_approved_runs,
    scoring.score_requests_batch,
    scoring.parse_score_requests,
    scoring.score_customer_table,
    scoring.explain_customer_scores,
    scoring.campaign_lists,
    scoring.check_deployed_model,
    scoring.smoke_score_sample,
    scoring.deployed_feature_importance,
    scoring.request_drift,
    totals.merge_customer_totals,
    refresh.refresh_clean_table,
    approximate.approx_raw_overview,
    approximate.approx_amount_quantiles,
    approximate.approx_rfm_scores,
    approximate.approx_training_profile,
    approximate.approx_customer_variety,
    feed.stream_clean_feed,
    feed.stream_customer_totals,
    feed.stream_daily_funnel,
    upgrades.stream_segment_upgrades,
    rescoring.stream_rescore_customers,
    requests.score_requests_stream,
    requests.stream_request_health,
    requests.stream_request_drift,
    accuracy.stream_live_accuracy,
    retraining.retrain_on_drift,
)
