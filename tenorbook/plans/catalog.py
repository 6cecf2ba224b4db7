"""Registry of built-in queries by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tenorbook.plans import (
    amendments,
    balances,
    benchmarks,
    cohorts,
    collection,
    delinquency,
    estimates,
    first_payment,
    ingestion,
    ledger,
    originations,
    predictions,
    publishing,
    quality,
    streams,
    valuation,
    write_offs,
)

_MODULES = (
    publishing,
    ingestion,
    quality,
    ledger,
    collection,
    delinquency,
    write_offs,
    balances,
    cohorts,
    first_payment,
    originations,
    valuation,
    benchmarks,
    amendments,
    streams,
    estimates,
    predictions,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def sql_definition(query_name: str) -> str | None:
    """Return the reference DuckDB SQL for a query, or None if it has no SQL equivalent."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )
