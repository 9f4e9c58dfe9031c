"""polyprism: table profiling, cleaning and per-target regression for polymer
structure data, written as Spark DataFrame operators and MLlib stages.

Subpackages:
    functions  -- Column expressions (finiteness, trimming, lexical counts, hashing).
    operators  -- Generic DataFrame operators that take column names as parameters.
    sources    -- Table readers, upload parsing, and file sinks.
    plans      -- Jobs over the polymer tables: each takes (spark, data_dir).
    streaming  -- Incremental ingestion of uploads with Structured Streaming.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions run on executors (pandas UDFs) are shipped by value, so
# workers do not need this package on their import path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

TARGETS = ["Tg", "FFV", "Tc", "Density", "Rg"]

__all__ = ["TARGETS"]
