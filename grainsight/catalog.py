"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from grainsight.plans import (
    commodities,
    countries,
    extracts,
    fertilizer,
    indicators,
    models,
    nutrition,
    outlook,
    phases,
    price_index,
    readings,
    refresh,
    spending,
    workbooks,
)
from grainsight.streaming import links as link_streams
from grainsight.streaming import phases as phase_streams
from grainsight.streaming import trade as trade_streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    refresh,
    phases,
    nutrition,
    spending,
    commodities,
    price_index,
    fertilizer,
    indicators,
    outlook,
    countries,
    workbooks,
    models,
    phase_streams,
    trade_streams,
    link_streams,
    extracts,
    readings,
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``data_dir``, by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
