"""Registry of lakehouse analyses, audits, models and streams, keyed by CLI name."""

from stockstrata.jobs import health, intake
from stockstrata.jobs.migration import import_bronze, import_inventory
from stockstrata.models.category import CategoryLearner
from stockstrata.models.depletion_forecast import DepletionForecaster
from stockstrata.models.low_stock_risk import LowStockRiskLearner
from stockstrata.models.price import PriceLearner
from stockstrata.models.reorder_rules import tune_reorder_rules
from stockstrata.models.segments import SegmentLearner
from stockstrata.plans import (
    bronze_quality,
    buying,
    commit_history,
    deliveries,
    depletion,
    gold,
    history,
    inventory_checks,
    relisting,
    scheduler_runs,
    silver,
    sketches,
    text_logs,
)
from stockstrata.streaming.alerts import start_alert_changes, start_stock_alerts
from stockstrata.streaming.counts import start_daily_feed_counts
from stockstrata.streaming.inventory import (
    start_category_report,
    start_inventory_upsert,
)

# Each analysis returns the same result as the dataset query with the same name.
ANALYSES = {
    "load_quality_profile": bronze_quality.load_profile,
    "file_arrival_lag": bronze_quality.arrival_lag,
    "store_delivery_gaps": bronze_quality.delivery_gaps,
    "daily_load_volume": bronze_quality.daily_volume,
    "label_variants": bronze_quality.label_variants,
    "suspect_readings": bronze_quality.suspect_readings,
    "frequent_products": bronze_quality.frequent_products,
    "approx_stock_quantiles": sketches.stock_and_price_quantiles,
    "clean_snapshots": silver.clean,
    "inventory_by_export_time": inventory_checks.inventory_by_export_time,
    "unfounded_critical_alerts": inventory_checks.unfounded_critical_alerts,
    "stale_products": inventory_checks.stale_products,
    "reorder_plan": gold.reorder_plan,
    "stock_value_rollup": gold.stock_value_rollup,
    "store_stock_summary": gold.store_stock_summary,
    "top_overstock": gold.top_overstock,
    "product_history": history.product_versions,
    "merge_counts_by_load": history.merge_counts_by_load,
    "month_end_inventory": history.month_end_inventory,
    "daily_category_stock": history.daily_category_stock,
    "stock_movements": history.stock_movements,
    "stock_status_transitions": history.status_transitions,
    "low_stock_episodes": history.low_stock_episodes,
    "price_changes": history.price_changes,
    "days_of_cover": depletion.days_of_cover,
    "smoothed_depletion_rate": depletion.smoothed_depletion,
    "relisted_product_groups": relisting.product_groups,
    "abc_classes": buying.abc_classes,
    "dead_stock": buying.dead_stock,
    "stockout_losses": buying.stockout_losses,
    "reorder_follow_up": buying.reorder_follow_up,
    "reorder_rule_tuning": tune_reorder_rules,
}

# Checks that compare Bronze with the stored inventory.
INVENTORY_CHECKS = {
    "silver_pending_files": inventory_checks.pending_files,
    "merge_conflicts": inventory_checks.merge_conflicts,
    "inventory_reconciliation": inventory_checks.disagreements,
}

# Each audit takes the lakehouse and the files in its landing folder.
AUDITS = {
    "landing_file_audit": lambda lake, files: intake.audit_files(
        lake, files, lake.snapshots.read(empty_like=files)
    ),
    "conversion_failures": intake.audit_conversions,
    "schema_drift_report": lambda _, files: deliveries.profile_field_types(files),
    "duplicate_deliveries": lambda _, files: deliveries.find_duplicate_deliveries(
        files
    ),
}

# Operational reports on the lakehouse, each mapped to a (source reader, query plan) pair.
HEALTH_REPORTS = {
    "run_log_daily_health": (health.runs, scheduler_runs.daily_health),
    "run_outages": (health.runs, scheduler_runs.outages),
    "layer_runs": (health.log_lines, text_logs.runs),
    "step_metrics": (health.log_lines, text_logs.step_metrics),
    "failure_causes": (health.log_lines, text_logs.failure_causes),
    "slow_steps": (health.log_lines, text_logs.slow_steps),
    "merge_history_metrics": (health.commits, commit_history.merge_metrics),
    "table_commit_summary": (health.commits, commit_history.commit_summary),
}

IMPORTS = {"bronze": import_bronze, "inventory": import_inventory}

MODELS = {
    "category": CategoryLearner,
    "price": PriceLearner,
    "low-stock-risk": LowStockRiskLearner,
    "depletion": DepletionForecaster,
    "segments": SegmentLearner,
}

STREAMS = {
    "inventory": start_inventory_upsert,
    "category-report": start_category_report,
    "stock-alerts": start_stock_alerts,
    "alert-changes": start_alert_changes,
    "feed-counts": start_daily_feed_counts,
}
