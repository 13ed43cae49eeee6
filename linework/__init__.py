"""linework: record-file and stream processing on Spark.

City/country CSV landing files, free-text files, wide TSV track files,
Avro and SequenceFile containers and object-store listings are turned
into typed DataFrames, joined, aggregated and written back out.  Every
operator is a DataFrame -> DataFrame or Column -> Column function, so
Catalyst plans, prunes and fuses the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers need no install."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
