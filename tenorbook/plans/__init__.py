"""Built-in queries. Each takes a Spark session and the data directory of a loan book.

Queries apply the operators with the given `Options` and return amounts as doubles. Queries that write
data use a new directory under `spark.checkpoint.dir`, unless `output_dir` is set.

Each query `name` is paired with `NAME_SQL`, a reference implementation in plain DuckDB SQL that uses the
default options and is not designed to scale. It defines the expected result, and tests check the query against it.
"""
