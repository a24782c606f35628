"""Exceptions for invalid job input that requires manual intervention."""


class InputError(ValueError):
    """The job input is invalid."""


class NoQuartersError(InputError):
    """A source folder contains no quarters to read."""


class MissingColumnError(InputError):
    """A source file is missing a required column."""


class SchemeError(InputError):
    """An industry classification scheme is malformed."""
