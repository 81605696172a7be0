"""The named queries of all packages, for running them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from quarterbook.analytics import queries as analytics
from quarterbook.ingest import queries as ingest
from quarterbook.learning import queries as learning
from quarterbook.models import queries as models
from quarterbook.plans import queries as plans
from quarterbook.quality import queries as quality
from quarterbook.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

# Building blocks of other queries, whose rows a named query already returns.
_HELPERS = (models.fact_rows,)


def named_queries() -> dict[str, Query]:
    """The warehouse's queries. Each takes a session and a data folder."""
    return discover_queries(
        ingest, plans, models, quality, analytics, streaming, learning
    )


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Every public function that the ``modules`` define, by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if function not in _HELPERS
    }
