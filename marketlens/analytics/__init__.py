"""Marketplace analyses over the gold star schema, grouped by subject.

Every job takes ``(spark, tables)`` and returns the analysis as a DataFrame.
``tables`` is a folder of raw tables, cleaned lazily into silver and gold, or a
``Gold`` over saved tables or published views. Catalyst plans the scan, cleaning, joins and
aggregations together, so each job reads only the columns it needs.
"""
