"""Custom exceptions raised by warehouse jobs."""


class WarehouseError(Exception):
    """Base class for errors that abort a job; the message explains what to fix."""


class ConfigurationError(WarehouseError):
    """A required setting is missing."""


class InputError(WarehouseError):
    """The input is missing or cannot be read."""


class ReconciliationError(WarehouseError):
    """A job's outputs do not reconcile with its input."""


class ConvergenceError(WarehouseError):
    """An iterative fit did not converge."""
