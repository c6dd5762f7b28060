"""Exception types that let callers distinguish failures, for example to decide whether to retry."""


class VarveError(Exception):
    """Base class for all exceptions that the library raises explicitly."""


class MissingInputError(VarveError):
    """Required input files or tables do not exist."""


class DestinationError(VarveError):
    """A job's output path or name cannot be used."""


class DataQualityError(VarveError):
    """The data violates a quality rule. Retrying with the same input will fail again."""


class EmptySelectionError(VarveError):
    """A selector matched nothing, so nothing was written."""


class InvalidRequestError(VarveError, ValueError):
    """The request arguments are malformed or conflict with each other."""


class ConvergenceError(VarveError):
    """A solver stopped before converging to the requested tolerance."""
