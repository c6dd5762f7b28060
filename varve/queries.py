"""Registry of all named queries. Each takes a SparkSession and the directory containing the input tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from varve.flights import queries as flights
from varve.governance import queries as governance
from varve.plans import queries as jobs
from varve.quotes import queries as quotes
from varve.streaming import queries as streams


def public_functions(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `module`, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: function
        for name, function in functions
        if function.__module__ == module.__name__ and name[0] != "_"
    }


QUERIES = {
    name: query
    for module in (jobs, quotes, flights, governance, streams)
    for name, query in public_functions(module).items()
}
