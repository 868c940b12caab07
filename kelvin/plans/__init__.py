"""Named jobs over the sensor tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected. Next to a job, a ``*_SQL`` constant states
the same result in portable SQL over tables named after the inputs; the
tests run it in DuckDB and compare.
"""
