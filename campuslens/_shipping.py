"""Ship the package's Python functions to executors by value.

Jobs that run Python on executors (grouped pandas functions, stateful stream functions)
must work whether or not this package is installed on the executors' Python path, so
functions and classes of the whole package are pickled with their code.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    package = module_name.split(".")[0]
    cloudpickle.register_pickle_by_value(sys.modules[package])
