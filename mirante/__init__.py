"""mirante: data-lake intake and monitoring jobs on Apache Spark.

The package turns raw feeds (database extracts, API responses, archives, SQL
dumps, legacy record files, HTML and XML documents) into clean staged tables,
and computes the checks and reports that keep a lake trustworthy: freshness,
load reconciliation, usage against a baseline, cost and daily digests.

Layout:

* ``functions`` - column expressions (text, dates, labels, keys).
* ``operators`` - DataFrame to DataFrame building blocks (conforming,
  de-duplication, latest-version selection, range and as-of look-ups).
* ``sources`` / ``sinks`` - table, file, archive and record readers; staged and
  date-partitioned writers and audit logs.
* ``documents`` - HTML, XML and log structuring over tables of documents.
* ``plans`` - the jobs themselves, one function per report or load.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

import sys

from pyspark import cloudpickle

# Ship this package's Python helpers (used inside UDFs) with the tasks that
# run them, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
