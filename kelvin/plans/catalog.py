"""Names of the jobs, for running them by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kelvin.plans import forecast, lateness, messages, readings, reports, settings, sinks, state, windows, words

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: fn
    for module in (messages, readings, windows, words, lateness, state, sinks, settings, reports, forecast)
    for name, fn in vars(module).items()
    if callable(fn) and getattr(fn, "__module__", None) == module.__name__
    and not name.startswith("_") and fn.__code__.co_varnames[:2] == ("spark", "root")
    and fn.__annotations__.get("return") == "DataFrame"
}
