"""Invoices entered at the rental counter: validation, updates and reconciliation against contracts."""
