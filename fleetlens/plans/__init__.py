"""End-to-end jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

A job reads its input tables, applies the operators with the fleet's default settings, and writes the outputs
listed in its docstring to subdirectories of ``output_dir``. If a job's result can be expressed as a single SQL
query, that reference query is in ``sql/`` under the job's name.
"""
