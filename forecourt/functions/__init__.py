"""Column expressions shared by the jobs. All are built from native Spark functions."""
