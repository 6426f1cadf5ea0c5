"""Jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the Parquet tables (plus optional
parameters) and returns a DataFrame. Jobs whose purpose includes writing tables write them
under the session's output folder (see ``genoflux.session.output_dir``) and return what
they wrote.
"""
