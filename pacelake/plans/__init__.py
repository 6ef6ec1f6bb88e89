"""Batch jobs, with one package per domain.

Modules contain DataFrame transformations and jobs that take their paths as arguments. Each
package's ``queries`` module runs them against a folder of raw tables, and its ``sql`` folder holds
equivalent DuckDB queries used by the tests.
"""
