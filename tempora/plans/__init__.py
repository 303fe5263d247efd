"""Named analytical queries, one module per business domain.

Each query is ``name(spark, tables, **params) -> DataFrame``: it reads the
tables it needs from the folder ``tables`` and returns a lazy result. Where
the answer can be stated in SQL, a ``*_SQL`` constant beside the query gives
the same answer for DuckDB over the same tables; the tests compare the two.
"""
