"""DuckDB reference SQL for the weighted ensemble of logged member predictions."""

from priceband.plans.common_sql import ensemble_predictions

WEIGHTED_ENSEMBLE = f"""
SELECT request_id, n_members, price_p05_pred, price_p95_pred FROM {ensemble_predictions()}
"""
