"""Fleet analytics: daily close, availability, utilization, segments and transfers between branches."""
