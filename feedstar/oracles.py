"""Run the DuckDB statements that restate each query, for tests.

``duckdb_rows(sql, folder)`` registers every ``<name>.parquet`` of a folder as
a view named ``<name>`` and returns the rows of ``sql``.
"""

from __future__ import annotations

import glob
import os


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
