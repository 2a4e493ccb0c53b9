"""Predefined jobs over a data directory, each a function of ``(spark, data_dir)``.

A plan loads its tables from the directory (see `roomtide.sources.catalog`) and applies the library's
transforms to them. Plans that write data accept an ``output`` directory, which defaults to a
scratch directory that exists for the lifetime of the application.

Where a plan's result can be expressed in SQL, an adjacent ``*_SQL`` constant holds a reference query
in DuckDB's dialect, not optimized for scale. The tests verify each plan against its reference query.
"""
