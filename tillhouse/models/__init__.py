"""Sales models. Each is fitted on aggregates, so training scans the orders only once."""
