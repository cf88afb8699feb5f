"""lakeshore: DataFrame-first jobs for spend publishing, web logs, change streams,
versioned tables and TF-IDF search, built on the public PySpark API.

Subpackages:

* ``sources``   - readers that turn raw tables (log lines, CSV lines, XML files,
                  change messages) into typed DataFrames, plus file round trips.
* ``functions`` - column expressions (parsers, cleaners, hashes) that stay JVM-side.
* ``operators`` - reusable DataFrame operators: merge, versioned history,
                  ordered prefix scans, TF-IDF, user-function wrappers, checks.
* ``plans``     - the jobs themselves, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming jobs over the change topic.
"""

import sys

from pyspark import cloudpickle

# Functions defined in this package (user functions, grouped maps, stream
# callbacks) are shipped to Python workers by value, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
