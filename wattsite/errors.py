"""Exceptions raised when a study cannot run on the given input."""


class SitingError(ValueError):
    """Base class for all errors explicitly raised by this library."""


class InvalidOptionsError(SitingError):
    """An option is unknown or out of range."""


class MissingColumnError(SitingError):
    """The input is missing a column required by the job."""


class EmptyReportError(SitingError):
    """The report has no rows."""


class UnusablePayloadError(SitingError):
    """A stored response contains no price table (strict mode only)."""


class UnreadableTimeError(SitingError):
    """Some rows have a missing or unparseable timestamp (strict mode only)."""


class NoHubPricesError(SitingError):
    """Basis cannot be computed because the hub has no valid prices."""


class ZeroCadenceError(SitingError):
    """Most prices have duplicate timestamps, so a window in hours cannot be converted to a row count."""


class IncompleteFeaturesError(SitingError):
    """Some points have missing features, and the caller chose not to drop them."""


class TooFewPointsError(SitingError):
    """There are not enough points to form a portfolio or to validate a model."""
