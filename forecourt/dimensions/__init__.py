"""Master data: branches, vehicles, parties, the calendar, vehicle classes and rate plans."""
