"""Commercial reports: closing totals, the charge ledger, revenue mixes and advisor performance."""
