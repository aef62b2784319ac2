"""Exception types that callers may want to handle separately."""


class BotsiftError(Exception):
    """Base class of the errors raised by this package."""


class ModelUnavailableError(BotsiftError):
    """Raised when a model is not in the registry or its weights cannot be found."""


class UnknownExperimentError(BotsiftError):
    """Raised when no runs exist for the given experiment name."""


class UntrainableError(BotsiftError):
    """Raised when the training data has only one class or no usable terms."""
