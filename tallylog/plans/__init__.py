"""Predefined jobs over a dataset directory, each of the form ``job(spark, data_dir) -> DataFrame``.

A plan reads the tables in `tallylog.sources.dataset`, runs an operator, model or streaming job end
to end and returns the result. Intermediate tables are written to the scratch directory, so the
dataset is never modified. Plans expressible in SQL have a query in ``sql/<plan name>.sql``.
"""
