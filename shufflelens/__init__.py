"""shufflelens: mine aggregated container logs of distributed jobs with Spark.

The package turns raw log lines into typed tables of shuffle fetch requests,
completed fetches and end-to-end transfer times, and ranks the machine-to-machine
links that made a job's shuffle slow.

Layout:

* ``functions`` - column expressions (machine names, log4j grammar, fetch fields).
* ``operators`` - reusable DataFrame transforms (filters, machine ids, as-of
  attribution, quantiles, sketches, graph and model fitting).
* ``sources``   - readers and writers (log tables, text logs, log archives, CSV).
* ``plans``     - end-to-end jobs; each takes a SparkSession and a folder of tables.
* ``streaming`` - the same extractions kept up to date from a stream of lines.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions and classes of this package that run on executors (pandas and
# Arrow batch functions, the archive data source) are shipped by value, so
# Python workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
