"""Jobs of (session, tables folder): read the stored tables, run an operator chain, write changes.

``sql/`` holds reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state."""
