"""Exceptions for expected job failures."""


class HaulcastError(Exception):
    """Base class for errors that abort a job with an explanatory message."""


class InputError(HaulcastError):
    """Raised when an input or saved artifact is missing, is unreadable or lacks a required column."""


class DataQualityError(HaulcastError):
    """Raised when rows fail a required data quality check."""
