"""Validation errors raised before any expensive work starts."""


class LearnframeError(ValueError):
    """Base class for all learnframe errors."""


class InputError(LearnframeError):
    """An input table does not have the columns, types or ordering that a job requires."""


class SettingsError(LearnframeError):
    """An option is out of range, or two options conflict."""


class ModelError(LearnframeError):
    """A model is missing or does not support the requested operation."""
