"""Predefined reports. Each is a function that takes a Spark session and the input table folder.

Reports that publish files accept an ``output`` folder, which defaults to ``inputs.default_output``.
Reports that replay a load or a stream start from empty tables in a new scratch folder. Where a result
can be expressed in SQL, the sibling ``*_sql`` module provides a DuckDB reference query to validate it.
"""
