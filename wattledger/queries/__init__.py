"""Named queries over a folder of input tables. Each is a function of `(spark, data_dir)`.

A query that wraps a job or stream runs it in a scratch folder and returns its output table. To
persist those tables, run the job directly with an output folder.

Queries that can be expressed in SQL have an equivalent `.sql` file of the same name; see
`definitions`.
"""
