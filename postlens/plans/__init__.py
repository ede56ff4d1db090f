"""Built-in reports over a folder of tables, each a function taking ``(spark, folder)``.

A report that can be expressed in SQL is followed by an equivalent DuckDB query, named
``<NAME>_SQL``. The queries favour clarity over speed; the tests compare the two results.
"""
