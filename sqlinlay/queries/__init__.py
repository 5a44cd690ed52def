"""Entry points that expose each job and analysis as ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables (see :mod:`sqlinlay.sources.tables`). Jobs run end to end
and write to a temporary store in the shared scratch folder. To persist the outputs, call the job in
:mod:`sqlinlay.plans`, :mod:`sqlinlay.streaming` or :mod:`sqlinlay.learning` with your own store.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sqlinlay.queries import (
    deployment,
    editing,
    extraction,
    folders,
    history,
    insight,
    live,
    predictions,
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by function name."""
    modules = (
        extraction,
        editing,
        folders,
        deployment,
        insight,
        history,
        live,
        predictions,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
