"""Registry of built-in queries by name. Each takes a SparkSession and the input directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from coldlane.analytics import queries as analytics
from coldlane.models import queries as models
from coldlane.plans import queries as plans
from coldlane.pricing import queries as pricing
from coldlane.quality import queries as quality
from coldlane.sources import queries as sources
from coldlane.warehouse import queries as warehouse

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (sources, warehouse, plans, quality, pricing, analytics, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
