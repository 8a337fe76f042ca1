"""Shipping Python functions to executors.

Modules whose functions run inside Python workers (pandas functions of
``applyInPandas``, ``mapInPandas``, ``foreachPartition``) register themselves
here, so that their functions are serialized by value and executors do not
need the package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
