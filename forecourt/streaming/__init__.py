"""Streaming jobs that incrementally update stored tables as extract files land.

Corrections can update contracts of any age, so late rows are never dropped and there is no event-time watermark.
Each micro-batch is compared with the stored rows in its id ranges, and only the changed ranges are written.
"""
