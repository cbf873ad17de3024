"""mlyard: machine-learning table jobs expressed as Spark DataFrame plans.

The package turns raw song, census and broadcast-shot tables into labelled
feature tables, tunes and scores ``pyspark.ml`` models on them, clusters
sparse vectors and reports every result as an ordinary DataFrame.

Layout:

* ``sources``   readers for delimited, census and sparse text, and table loading
* ``functions`` column expressions: labels, keyed hashing, sparse-array maths
* ``operators`` reusable DataFrame operators (encoding, splitting, PCA, models, metrics)
* ``plans``     the end-to-end jobs built from the operators
* ``streaming`` Structured Streaming versions of ingest and scoring
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python tasks (grouped-map and
# batch UDFs) travel to the workers by value, so executors need no installed
# copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
