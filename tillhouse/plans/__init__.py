"""Jobs: functions of a session and a lake folder that read, compute, store and return a table.

A job that stores tables also takes ``warehouse_dir``. Without one it works in a new scratch
warehouse, as a trial run from nothing. Beside each module, a ``_sql`` module states the same
results as plain DuckDB SQL over the lake tables; the tests hold the jobs to it.
"""
