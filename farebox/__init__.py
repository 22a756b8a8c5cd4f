"""farebox: billing analytics for a non-emergency medical transport booking site, on Spark.

The site stores each booking as a header row (``posts``) plus key/value attribute rows
(``postmeta``).  farebox pivots those attributes into typed booking records, cuts patient
and route fields out of serialized text, prices three-leg trips with exact decimal
rounding, exports and reloads CSV extracts, and totals trips, amounts and distances per
billing period.  Every job is a DataFrame plan; nothing row-wise runs in Python on the
hot path.
"""

__all__ = ["schemas", "session"]
