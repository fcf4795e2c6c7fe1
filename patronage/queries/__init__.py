"""Predefined analyses of a retailer's data folder, each a function of ``(spark, data_dir)``.

They bind the operators and jobs to the tables and dates of :mod:`patronage.queries.retailer`. Job
output goes to a scratch folder; to keep it, call :mod:`patronage.plans` directly.
For exact results, ``<module>_sql`` provides the equivalent DuckDB SQL as a reference for the tests.
"""
