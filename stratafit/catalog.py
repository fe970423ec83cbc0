"""Registry of the jobs available from the command line, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from stratafit.plans import (
    articles,
    boosting,
    deliveries,
    deployment,
    experiment_logs,
    feature_selection,
    graphs,
    mlp,
    neighbors,
    optimizers,
    reductions,
    reviews,
    score_logs,
    stored_models,
    study,
    svm,
    trees,
)
from stratafit.streaming import ingestion, monitoring, scoring

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the public functions that take ``spark`` and ``data_dir`` and return a DataFrame.

    Functions with a ``tasks`` parameter are excluded because they only load data for the jobs.
    """

    def is_job(function: Callable) -> bool:
        signature = inspect.signature(function)
        param_names = list(signature.parameters)
        has_job_params = (
            param_names[:2] == ["spark", "data_dir"] and "tasks" not in param_names
        )
        return has_job_params and signature.return_annotation == "DataFrame"

    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and is_job(function)
    }


JOBS = discover_jobs(
    study,
    deployment,
    articles,
    deliveries,
    neighbors,
    trees,
    boosting,
    svm,
    mlp,
    optimizers,
    stored_models,
    score_logs,
    experiment_logs,
    graphs,
    feature_selection,
    reductions,
    reviews,
    ingestion,
    scoring,
    monitoring,
)
