"""cumulus: a Spark-native warehouse for daily snapshots of cumulative counters.

The package turns periodic snapshots of cumulative totals (one row per entity
and day) into a checked star schema and reporting marts:

* ``sources``   - read the fetch logs, landed CSV lines and stored tables.
* ``sinks``     - idempotent, atomic writes: day replacement, table swaps.
* ``functions`` - exact scalar column expressions (rounding, ratios, dates).
* ``operators`` - generic DataFrame operators (deltas, moving averages,
  latest-per-key, distributed ranking, data-quality checks).
* ``plans``     - the warehouse models and reports built from those pieces.
* ``streaming`` - Structured Streaming ingestion of the logs and landed files.

Every operator takes column names as arguments; only ``schemas`` and the
``plans`` modules know the epidemic counters used by the worked example.
"""

import sys

__version__ = "0.1.0"


def _ship_code_with_udfs() -> None:
    """Pickle this package's functions by value inside Python UDFs.

    The pandas UDFs and grouped-map functions then carry their code to the
    executors, which need not have the package installed.
    """
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_code_with_udfs()
