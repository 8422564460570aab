"""Runnable jobs: each reads the input tables from a folder and returns its result.

Every job is a function of (spark, tables_dir, ...) returning a lazy
DataFrame, so it can be written, shown or joined further by the caller.
"""
