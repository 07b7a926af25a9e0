"""Ship Python helpers with the tasks that call them.

Modules that define pandas UDFs or grouped-map functions register here so that Spark serializes
their code with the task instead of importing it on the executors; the package then does not have
to be installed on every worker.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_with_tasks(module: ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
