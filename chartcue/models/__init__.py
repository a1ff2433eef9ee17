"""Prediction, forecasting and clustering models trained on the report's source tables."""

from chartcue.models.habits import author_habit_clusters
from chartcue.models.lateness import late_signature_risk
from chartcue.models.routing import cosigner_prediction, missing_service_prediction
from chartcue.models.signing_days import unusual_signing_days
from chartcue.models.volume import note_volume_forecast

__all__ = [
    "author_habit_clusters",
    "cosigner_prediction",
    "late_signature_risk",
    "missing_service_prediction",
    "note_volume_forecast",
    "unusual_signing_days",
]
