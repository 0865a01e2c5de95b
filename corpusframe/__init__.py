"""corpusframe: text vectorization and score summaries as Spark DataFrame jobs.

The library turns lines of text into bag-of-words, TF-IDF and latent semantic
indexing (LSI) vectors, with models fitted per group of documents (for example
chunks of five consecutive lines, or one source file) or across a whole corpus,
and it summarizes numeric score records (row totals, unpivoting, rounded means).

Every operator is a function from DataFrame to DataFrame.  Jobs in
``corpusframe.plans`` and ``corpusframe.streaming`` wire the operators to
tables and folders.
"""

__version__ = "0.1.0"

import sys as _sys


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so executors need not install it."""
    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(_sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_ship_with_tasks()
