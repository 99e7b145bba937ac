"""Exception types raised by the library."""


class ThreadlensError(ValueError):
    """Base class for errors caused by the caller's settings or data."""


class SettingsError(ThreadlensError):
    """Raised when the settings are invalid regardless of the input data."""


class DataQualityError(ThreadlensError):
    """Raised when data fails strict validation or a quality check, or misses a sampling quota."""


class SizeLimitError(ThreadlensError):
    """Raised when a table that must fit in one process, such as a set of centres, is too large."""
