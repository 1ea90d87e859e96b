"""Report catalog for the CLI, built from the public functions of this package's report modules."""

import inspect

from vidalens.plans import (
    beneficiaries,
    contracts,
    demographics,
    estimates,
    indicators,
    market,
    membership,
    networks,
    quality,
    updates,
)

_REPORT_MODULES = (
    indicators,
    demographics,
    contracts,
    beneficiaries,
    market,
    membership,
    networks,
    quality,
    updates,
    estimates,
)

REPORTS = {
    name: function
    for module in _REPORT_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
