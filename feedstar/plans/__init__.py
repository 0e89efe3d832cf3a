"""End-to-end jobs and queries, each a function of (spark, folder of tables)."""
