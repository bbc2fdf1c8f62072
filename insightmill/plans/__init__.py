"""The batch jobs.

Every job is a function of a session and a data folder that returns its result as a DataFrame. Jobs that also write
files take an ``output`` folder (see ``storage.runs``) and use scratch space if it is left out. The ``*_sql`` modules
state many of the results a second time, in DuckDB's SQL, for the tests to compare with.
"""
