"""Table operators: cleaning, quality gate and report, lookup joins, versions, windows, graphs.

Each operator is a function ``DataFrame -> DataFrame`` (or several DataFrames in, one out) that
builds a plan and runs no Spark action, so callers chain them freely with ``DataFrame.transform``.
"""
