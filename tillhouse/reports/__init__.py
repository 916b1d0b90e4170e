"""Sales reports.

Every report aggregates by ids and dates first. Name lookups, subtotals and window functions then
run on the aggregates, whose row count does not scale with the number of sales.
"""
