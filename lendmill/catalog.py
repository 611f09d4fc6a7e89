"""Registry of standalone jobs, keyed by name.

A job is a function in a package's `queries` module that takes `(spark, source)` and returns a DataFrame.

* `source` is a warehouse with an ingested bronze layer, or a directory of extracts.
* `target`, for jobs that write tables, is the root of the output warehouse. If omitted, the tables are
  written to the application's scratch space, making the job a dry run.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lendmill.marts import queries as marts
from lendmill.ml import queries as ml
from lendmill.plans import queries as plans
from lendmill.quality import queries as quality
from lendmill.serving import queries as serving
from lendmill.sources import queries as sources


def _is_job_function(name: str, function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required_params = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return not name.startswith("_") and required_params == ["spark", "source"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sources, quality, marts, plans, ml, serving)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and _is_job_function(name, function)
}


def summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
