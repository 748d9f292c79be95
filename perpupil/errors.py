"""Exceptions for problems that an operator can fix."""


class InputError(ValueError):
    """Raised when the input data or the requested districts or jobs are invalid."""
