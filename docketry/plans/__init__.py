"""Batch jobs and reports.

A *job* takes a SparkSession and the landing directory and returns a DataFrame. Jobs in the ``reports`` modules are thin
wrappers that pass tables to DataFrame transformations of the same name, which can be reused with any other source.
Jobs that write output take an optional ``save_folder``, which defaults to a new directory in ``spark.checkpoint.dir``.
"""
