"""Ready-made jobs: each takes a SparkSession and the folder holding the tables, runs one job
over the whole tables and returns its result as a DataFrame.

Jobs that maintain a table or a zone write their output under the session's shared checkpoint
folder (``spark.checkpoint.dir``) in a fresh sub-folder, and return what they wrote, read back.
"""
