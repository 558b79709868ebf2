"""Exceptions for problems that the caller can fix."""


class TillsightError(Exception):
    """Base class for input and configuration errors, as opposed to Spark or library failures."""


class MissingInputError(TillsightError):
    """A required input is missing from the data directory."""


class UnreadableInputError(TillsightError):
    """An input exists, but reading it would skip entire files or return no data."""


class MissingColumnsError(TillsightError):
    """An input is missing required columns."""


class MissingOutputError(TillsightError):
    """An output table is missing or only partially written."""


class MissingSharedFolderError(TillsightError):
    """No shared directory for intermediate results is configured on the cluster."""


class UnusableOutputError(TillsightError):
    """A job cannot write its tables to the given output directory."""


class IncompleteGridError(TillsightError):
    """A segment or action grid has an unlabeled cell."""


class UntrainableError(TillsightError):
    """The training data is insufficient to fit a classifier."""
