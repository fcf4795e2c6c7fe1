"""DataFrame operators: each takes DataFrames and returns a DataFrame without writing any output.

Operators that need global statistics, such as bin edges or capping limits, compute them eagerly
when called. Where a docstring asks for a *materialized* input, the operator scans it more than
once: pass a DataFrame read from files or returned by :func:`patronage.session.materialize`.
"""
