"""Reference SQL of the queries, for testing the Spark jobs against an
independent engine (DuckDB) over the same tables registered as views named
accounts, score_log, campaign_assignments and model_registry.

Each statement is a top-level constant next to the job it checks; this
module only gathers them by query name. Queries whose result is learned
(models, clusters, bootstrap) have no statement: they are tested against
their laws and brute-force versions instead.
"""

from __future__ import annotations


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL of the same result (default parameters)."""
    from churnscope.plans import evaluation as ev
    from churnscope.plans import feature_stats as fs
    from churnscope.plans import ingest as ig
    from churnscope.plans import monitoring as mo
    from churnscope.plans import movements as mv
    from churnscope.plans import outlook as ol
    from churnscope.plans import overview as ov
    from churnscope.plans import scoring as sc
    from churnscope.plans import segmentation as sg
    from churnscope.plans import survival as sv

    return {
        "ingest_accounts": ig.INGEST_ACCOUNTS_SQL,
        "merge_monthly_export": ig.MERGE_MONTHLY_EXPORT_SQL,
        "coerce_numeric": ig.COERCE_NUMERIC_SQL,
        "export_table": ig.EXPORT_TABLE_SQL,
        "fe_rfm_raw": fs.FE_RFM_RAW_SQL,
        "fe_rfm_scores": fs.FE_RFM_SCORES_SQL,
        "fe_rfm_segment": fs.FE_RFM_SEGMENT_SQL,
        "fe_rfm_class": fs.FE_RFM_CLASS_SQL,
        "fe_change_signals": fs.FE_CHANGE_SIGNALS_SQL,
        "fe_friction": fs.FE_FRICTION_SQL,
        "fe_depth": fs.FE_DEPTH_SQL,
        "fe_contract": fs.FE_CONTRACT_SQL,
        "fe_engagement": fs.FE_ENGAGEMENT_SQL,
        "fe_ltv": fs.FE_LTV_SQL,
        "fe_onehot": fs.FE_ONEHOT_SQL,
        "fe_nps_category": fs.FE_NPS_CATEGORY_SQL,
        "quantile_cut": fs.QUANTILE_CUT_SQL,
        "build_feature_table": fs.BUILD_FEATURE_TABLE_SQL,
        "feature_export": fs.FEATURE_EXPORT_SQL,
        "rfm_by_segment": fs.RFM_BY_SEGMENT_SQL,
        "rfm_heatmap": fs.RFM_HEATMAP_SQL,
        "friction_by_segment": fs.FRICTION_BY_SEGMENT_SQL,
        "friction_by_region": fs.FRICTION_BY_REGION_SQL,
        "ltv_describe": fs.LTV_DESCRIBE_SQL,
        "churn_correlation": fs.CHURN_CORRELATION_SQL,
        "box_stats": fs.BOX_STATS_SQL,
        "scored_accounts": sc.SCORED_ACCOUNTS_SQL,
        "risk_deciles": sc.RISK_DECILES_SQL,
        "evaluation_rows": sc.EVALUATION_ROWS_REFERENCE_SQL,
        "global_filter": ov.GLOBAL_FILTER_SQL,
        "kpi_summary": ov.KPI_SUMMARY_SQL,
        "quadrant_counts": ov.QUADRANT_COUNTS_SQL,
        "churn_by_segment": ov.CHURN_BY_SEGMENT_SQL,
        "value_counts": ov.VALUE_COUNTS_SQL,
        "top20_priority": ov.TOP20_PRIORITY_SQL,
        "score_bands": ov.SCORE_BANDS_SQL,
        "quadrant_summary": sg.QUADRANT_SUMMARY_SQL,
        "region_quadrant": sg.REGION_QUADRANT_SQL,
        "region_quadrant_pivot": sg.REGION_QUADRANT_PIVOT_SQL,
        "region_risk": sg.REGION_RISK_SQL,
        "segment_risk": sg.SEGMENT_RISK_SQL,
        "segment_export": sg.SEGMENT_EXPORT_SQL,
        "auc_roc": ev.AUC_ROC_SQL,
        "average_precision": ev.AVERAGE_PRECISION_SQL,
        "brier": ev.BRIER_SQL,
        "model_comparison": ev.MODEL_COMPARISON_SQL,
        "best_model": ev.BEST_MODEL_SQL,
        "roc_curve": ev.ROC_CURVE_SQL,
        "pr_curve": ev.PR_CURVE_SQL,
        "cumulative_lift": ev.CUMULATIVE_LIFT_SQL,
        "decile_table": ev.DECILE_TABLE_SQL,
        "calibration": ev.CALIBRATION_SQL,
        "confusion": ev.CONFUSION_SQL,
        "threshold_metrics": ev.THRESHOLD_METRICS_SQL,
        "km_global": sv.KM_GLOBAL_SQL,
        "km_horizons": sv.KM_HORIZONS_SQL,
        "km_90d_by_segment": sv.KM_90D_BY_SEGMENT_SQL,
        "km_by_group": sv.KM_BY_GROUP_SQL,
        "campaign_effect": sv.CAMPAIGN_EFFECT_SQL,
        "retention_cohorts": sv.RETENTION_COHORTS_SQL,
        "mrr_movements": mv.MRR_MOVEMENTS_SQL,
        "quadrant_migration": mv.QUADRANT_MIGRATION_SQL,
        "early_warning": ol.EARLY_WARNING_SQL,
        "revenue_forecast": ol.REVENUE_FORECAST_SQL,
        "score_density": mo.SCORE_DENSITY_SQL,
        "psi": mo.PSI_SQL,
        "psi_by_period": mo.PSI_BY_PERIOD_SQL,
        "psi_by_segment": mo.PSI_BY_SEGMENT_SQL,
        "psi_by_region": mo.PSI_BY_REGION_SQL,
        "score_freshness": mo.SCORE_FRESHNESS_SQL,
        "score_log_quality": mo.SCORE_LOG_QUALITY_SQL,
    }
