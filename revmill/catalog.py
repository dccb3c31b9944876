"""Registry of the reports that depend only on the source tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from revmill.plans.billing import reports as billing
from revmill.plans.contact import reports as contact
from revmill.plans.identity import reports as identity
from revmill.plans.models import reports as models
from revmill.plans.quality import reports as quality
from revmill.plans.recipes import (
    aggregating,
    converting,
    filtering,
    joining,
    loading,
    sequencing,
)
from revmill.plans.revenue import reports as revenue
from revmill.plans.scoring import reports as scoring
from revmill.plans.staging import reports as staging
from revmill.plans.work import reports as work

DOMAIN_MODULES = (
    scoring,
    staging,
    billing,
    revenue,
    work,
    contact,
    identity,
    quality,
    models,
)
RECIPE_MODULES = (loading, filtering, joining, aggregating, sequencing, converting)


def _has_report_signature(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "source"]


REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in DOMAIN_MODULES + RECIPE_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and _has_report_signature(function)
}
