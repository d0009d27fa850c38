"""Spark-native preparation, classification and evaluation of labelled news text.

The package is organised as:

* ``functions``  column expressions (text measures, seeded draws, scores);
* ``operators``  DataFrame-to-DataFrame steps (labels, profiling, sampling,
  augmentation, TF-IDF, sequences, models, evaluation, tuning, validation);
* ``sources``    readers and stores (JSON Lines dumps, zip archives, feature,
  label, report, model and tuning-log stores);
* ``plans``      end-to-end jobs that take ``(spark, data_dir)``;
* ``streaming``  ingestion and classification of articles as they arrive.
"""

__version__ = "0.1.0"


def _ship_code_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Jobs that run Python on executors (archive reading, tokenizing, batch
    scoring) then work without the package being installed on every worker.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_by_value()
