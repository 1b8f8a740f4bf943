"""Select battery sites from nodal electricity prices using Apache Spark."""

import sys

from pyspark import cloudpickle

from wattsite.errors import SitingError
from wattsite.operators.normalize import ReportFormat, normalize_prices
from wattsite.operators.panel import price_panel, report_panel
from wattsite.options import SelectionOptions
from wattsite.session import session_builder
from wattsite.sources.store import published

# Pickle the few Python functions used in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ReportFormat",
    "SelectionOptions",
    "SitingError",
    "normalize_prices",
    "price_panel",
    "published",
    "report_panel",
    "session_builder",
]
