"""The shop's data pipelines, with one package per domain.

In each package, the modules define functions that operate on DataFrames and paths, ``queries``
binds them to a data directory, and each ``.sql`` file is the DuckDB equivalent of the query with
the same name.
"""
