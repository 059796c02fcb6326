"""quarry: Spark jobs that take raw catalog pages, passenger records and help-centre
questions through to clean tables, statistics, trained models and answers.

Sub-packages:

* ``sources``   - reading the raw tables and stored web pages, writing snapshots.
* ``functions`` - column expressions (text cleaning, rounding, JSON checks).
* ``operators`` - DataFrame-in, DataFrame-out building blocks (ids, ranking,
  profiling, splits, features, retrieval, answering).
* ``plans``     - whole jobs that read tables by name from a folder and return
  one result DataFrame each.
* ``streaming`` - the continuous question-answering job.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python
    workers, so executors run pandas UDFs without the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
