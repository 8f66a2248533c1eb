"""End-to-end jobs.

Each job has a DataFrame-level form (inputs and parameters as arguments) and a
``*_query(spark, tables_dir)`` form that reads the input tables of a folder and
runs the job with its standard parameters.
"""
