"""Audit deliveries, the store and the star schema for constraints that file storage does not enforce."""
