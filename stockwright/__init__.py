"""PySpark jobs for a retailer's daily stock, order and price reports.

``plans`` contains the jobs, which read a directory of tables and publish reports. They are built
from ``operators`` and ``models`` (DataFrame transformations), ``functions`` (Column expressions)
and ``sources`` (readers and writers). ``streaming`` maintains continuously updated tables.
"""

from stockwright.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
