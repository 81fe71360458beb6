"""Responder-facing reports: lists, boards, titles and links, computed over whole tables.

Each report is a DataFrame transformation, followed by a job that runs it on a directory of tables.
A .sql file named after a job contains the equivalent DuckDB query.
"""
