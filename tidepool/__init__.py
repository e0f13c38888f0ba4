"""tidepool: event and log analytics as Spark DataFrame jobs.

Modules:
    sources    readers for tables, text folders, sequences, topics and ranges
    functions  column expressions (splitting, hashing, IPs, JSON messages)
    operators  DataFrame operators (running scans, windows, joins, state)
    sinks      result folders, keyed tables, document and key-value writers
    streaming  Structured Streaming jobs with checkpoints and watermarks
    plans      the named jobs, each a function of (spark, root, **params)
"""

import sys

try:
    from pyspark import cloudpickle

    # Functions defined in this package travel to Python workers by value,
    # so executors need no installed copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass
