"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txnrisk.plans import (
    alert_table,
    archive,
    estimates,
    flow,
    learning,
    patterns,
    review,
    screening,
    streams,
    telemetry,
    traffic,
    tuning,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    screening,
    flow,
    alert_table,
    archive,
    streams,
    patterns,
    review,
    tuning,
    traffic,
    telemetry,
    estimates,
    learning,
)

# Every public function defined in these modules is registered as a plan.
PLANS: dict[str, Plan] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
