"""Source table profiling and data quality audits for keys, timeliness and billing totals."""
