"""labelwork: the data side of text and image classification as Spark jobs.

The package turns raw review files, label manifests, stored images, scoring
requests, prediction tables and training telemetry into clean, labelled,
balanced and split datasets, model inputs, evaluation metrics, model-selection
decisions and profiling reports. Every operator is a DataFrame-to-DataFrame
function (``operators``) or a Column-to-Column function (``functions``);
``plans`` holds the end-to-end jobs and ``streaming`` the request stream.
"""

__version__ = "0.1.0"


def _ship_code_with_udfs() -> None:
    """Pickle this package's functions by value inside Python UDFs.

    Executors then run the UDFs without the package being installed on them.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_udfs()
