"""Exceptions raised for invalid job input."""


class InputError(ValueError):
    """Base class for input that cannot be processed."""


class NoExportsError(InputError):
    """A landing directory contains no CSV or Parquet exports."""


class RejectedInputError(InputError):
    """A job in strict mode found input that lenient mode would quarantine."""


class RepeatedIdError(InputError):
    """A corpus contains duplicate notice ids."""


class SettingsError(InputError):
    """Settings are invalid or differ from those used to build a stored table."""
