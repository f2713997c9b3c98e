"""Reason codes for rejected runs, files, pages, tables and rows."""

from enum import StrEnum


class Reason(StrEnum):
    """The values of the ``reason`` column in parsed rows and quarantine tables."""

    # Entire runs
    UNKNOWN_COURT = "UNKNOWN_COURT"
    NOT_IMPLEMENTED = "NOT_IMPLEMENTED"
    UNKNOWN_ENTITY = "UNKNOWN_ENTITY"
    STRICT_FAILURE = "STRICT_FAILURE"
    FILE_UNREADABLE = "FILE_UNREADABLE"
    RUN_NOT_LISTED = "RUN_NOT_LISTED"

    # Raw files
    PATH_MISFIT = "PATH_MISFIT"
    FILE_TOO_LARGE = "FILE_TOO_LARGE"
    KEY_TAKEN = "KEY_TAKEN"

    # Pages and tables
    ENVELOPE_MALFORMED = "ENVELOPE_MALFORMED"
    ENVELOPE_MISSING = "ENVELOPE_MISSING"
    HEADER_NOT_FOUND = "HEADER_NOT_FOUND"

    # Rows (WIDTH_MISMATCH can also apply to an entire table)
    WIDTH_MISMATCH = "WIDTH_MISMATCH"
    ELEMENT_MISSING = "ELEMENT_MISSING"
    AMOUNT_UNPARSEABLE = "AMOUNT_UNPARSEABLE"
    DATE_UNPARSEABLE = "DATE_UNPARSEABLE"
    TYPE_MISMATCH = "TYPE_MISMATCH"
    NON_LATIN1 = "NON_LATIN1"
