"""End-to-end jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
Jobs that store outputs write them under the session's output root (see
``cardknn.session``), each in a folder named after the job.
"""
