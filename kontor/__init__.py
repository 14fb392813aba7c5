"""kontor: Spark jobs that turn a publisher's raw order, reader and article data into warehouse tables.

The package is a library of plain functions from DataFrames to DataFrames (``operators``,
``functions``), readers (``sources``), writers (``sinks``), table builders and runs (``plans``)
and continuous versions of the order and customer loads (``streaming``).
"""
