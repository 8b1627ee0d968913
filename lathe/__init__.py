"""lathe: batch machine-learning jobs on Spark DataFrames.

The package reads raw delimited lines and CSV cells, types and validates them
(setting bad input aside in quarantine tables), encodes categories, assembles
feature vectors, splits data reproducibly, and fits and scores k-means, linear
regression (elastic net and fixed-step gradient descent), logistic regression
and random forests, with weighted-F1 evaluation and resumable grid search.

Layout:

* ``lathe.sources``   - readers for text, header-less CSV and header CSV.
* ``lathe.functions`` - column expressions (tokenising, strict number checks,
  ordinal codes, hashing for splits).
* ``lathe.operators`` - DataFrame-to-DataFrame operators and estimators.
* ``lathe.plans``     - end-to-end jobs over a folder of input tables.
* ``lathe.streaming`` - Structured Streaming ingest and scoring jobs.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Pickle this package's functions by value when Spark ships them to workers.

    Pandas UDFs defined here then run on executors where the package is not
    installed; nothing changes when it is.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()
