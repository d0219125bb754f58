"""Batch jobs (extract, transform, model and load) and the pipelines that chain them.

Each module has an entry point that takes storage locations, plus ``(spark, data_dir)`` wrappers that
run it on the tables in a data directory, write to scratch storage, and return the stored output.
"""
