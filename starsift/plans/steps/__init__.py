"""Individual steps of the standard reports, exposed as standalone queries.

They use the same functions as the reports and return intermediate results. Use them to debug where
a line was dropped or how a metric was computed.
"""
