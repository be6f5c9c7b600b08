"""Entry points for all jobs and reports, each taking a SparkSession and a data directory.

The data directory is read-only and contains the tables listed in `stowline.sources.datasets`. Jobs write
to a new directory under `spark.checkpoint.dir` and return their output.
"""
