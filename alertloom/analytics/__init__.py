"""Analytics jobs for tuning alert rules, senders and on-call workload.

Each analysis is a DataFrame transformation, followed by the job that runs it on a data directory.
A .sql file named after a job contains the equivalent DuckDB query.
"""
