"""Exceptions raised by genoloom."""


class InputError(ValueError):
    """Raised when an input is missing, empty, too large or inconsistent with other inputs."""
