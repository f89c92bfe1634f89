"""tessera: Spark-native pipelines for instrument readings, model scoring and feed ingestion.

The package is a set of ``DataFrame -> DataFrame`` operators (``tessera.operators``),
``Column`` helpers (``tessera.functions``), readers and writers (``tessera.sources``),
composed jobs that take ``(spark, base_dir)`` (``tessera.plans``) and incremental
versions of the long-running jobs (``tessera.streaming``).
"""

import sys

from pyspark import cloudpickle

from tessera.session import build_session, work_dir

# Functions that run inside tasks (CSV-object parsing, solving systems,
# writing report files) are shipped with the task instead of being imported by
# name, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "work_dir"]
