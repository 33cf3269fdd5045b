"""Base exception for the library."""


class JobError(Exception):
    """A job failure whose message explains the cause without needing a traceback."""
