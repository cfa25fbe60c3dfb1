"""Column expressions built from native Spark functions, without UDFs.

Each step in building an expression is a JVM call, and streams and backfills plan the same
expressions repeatedly. Columns are immutable, so large fixed expressions are built once and cached.
"""
