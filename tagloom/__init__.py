"""tagloom: hashtag recommendation and tag analytics as Spark DataFrame jobs.

The package turns user-tag ratings, a tag dictionary, media documents and
search requests into related-tag recommendations, model error reports,
popularity rankings and data-quality summaries.  Every job is a function that
takes DataFrames (or a folder of input tables) and returns a DataFrame, so
Catalyst plans the whole pipeline and the work is spread over the cluster.

Sub-packages:

* ``functions``  column expressions (parsing, hashing, JSON counts, vectors)
* ``sources``    readers with fixed schemas for tables, text and JSON files
* ``operators``  table transforms: dictionary, ratings, scoring, top-k, ...
* ``plans``      end-to-end jobs (training, recommendation, refresh) and the
                 catalogue of named queries over a folder of tables
* ``streaming``  Structured Streaming versions of the ingest and serving jobs
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Send this package's functions to Python workers by value.

    The Arrow kernels (top-k scoring, batched solves) are functions of this
    package.  Pickling them by value means executors need only NumPy, pandas
    and PyArrow, not an installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
