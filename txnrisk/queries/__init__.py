"""Job entry points. Each takes a Spark session and a data directory and returns a DataFrame.

The data directory holds the tables defined in `txnrisk.sources.inputs`. Jobs that write output use a new
scratch directory under `spark.checkpoint.dir` that exists for the lifetime of the application. To keep their
outputs, call the functions in `txnrisk.plans` and `txnrisk.streaming` with your own output directory.
"""
