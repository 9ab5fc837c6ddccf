"""DataFrame -> DataFrame building blocks: cleaning, joins, reports, running
totals, upserts, row history, file layout and approximate aggregates."""

from clicklake.operators import clean, history, joins, layout, lookup, merge, prices, reports, sketches, windows

__all__ = ["clean", "history", "joins", "layout", "lookup", "merge", "prices", "reports", "sketches", "windows"]
