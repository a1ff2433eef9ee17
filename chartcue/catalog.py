"""Registry of queries by name. Each takes a SparkSession and a source, and returns a DataFrame."""

from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from chartcue import analytics, audits, models, plans, steps, streaming
from chartcue.jobs import rehearsals

Query = Callable[..., DataFrame]

QUERY_GROUPS: dict[str, ModuleType] = {
    "report": plans,
    "rehearsals": rehearsals,
    "analytics": analytics,
    "audits": audits,
    "models": models,
    "streaming": streaming,
    "steps": steps,
}

QUERIES: dict[str, Query] = {
    name: getattr(group, name)
    for group in QUERY_GROUPS.values()
    for name in group.__all__
}
