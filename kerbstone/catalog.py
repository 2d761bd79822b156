"""Registry of all queries in the package, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbstone.plans import (
    area_studies,
    cleaning,
    decoding,
    double_entries,
    encoding,
    enrichment,
    exploration,
    imputation,
    intake,
    missing_data,
    outliers,
    profiling,
    refresh,
    stage_runs,
    trunk_roads,
    years,
)
from kerbstone.streaming import monitors, preparation

# Listed in typical workflow order.
MODULES = (
    intake,
    exploration,
    profiling,
    missing_data,
    imputation,
    trunk_roads,
    double_entries,
    outliers,
    cleaning,
    encoding,
    decoding,
    enrichment,
    area_studies,
    stage_runs,
    refresh,
    years,
    monitors,
    preparation,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in MODULES for name in module.__all__
}
