"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` is a directory of exported tables; see :class:`marketlake.sources.dataset.Dataset`. A query
that wraps a job runs it in a new scratch lake and returns the job's stored output.

Each module has a companion ``*_sql`` module with reference implementations in plain DuckDB SQL, which
are not designed to scale. The tests compare the results of the two.
"""
