"""matchlens: game-telemetry analytics on Apache Spark.

Raw match documents (JSON text delivered in batch files) are parsed once into
a silver layer of documents, participants, teams and row statuses; every job
reads that layer and is expressed as DataFrame operations so Catalyst can
prune, push down and plan the shuffles.
"""

import sys

from pyspark import cloudpickle

# Python code that runs inside Spark tasks (pandas UDFs, mapInPandas) is
# shipped by value, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
