"""dropwatch: a Spark engine that scores game publishers for a short-term share-price drop.

The package turns landed share prices, store reviews, patch notes and search
interest into a business-day feature table per company, fits a crisis index on
history, and trains and applies a stacked MLlib classifier for a fall of 2% or
more within three weekdays. Every operator is a DataFrame -> DataFrame function
over all companies at once; ``dropwatch.jobs`` wires them to the landed tables.
"""

__all__ = ["jobs"]
