"""Exceptions raised when a job can't produce a valid result."""


class PatronageError(Exception):
    """Base class for the library's exceptions."""


class LedgerSchemaError(PatronageError, ValueError):
    """The input table is missing required ledger columns."""


class CoincidingEdgesError(PatronageError, ValueError):
    """Duplicate quantile edges prevent splitting the values into the requested number of bins."""


class ModelParameterError(PatronageError, ValueError):
    """A model parameter is missing, not finite or not positive."""


class FitError(PatronageError, RuntimeError):
    """A model can't be fitted: there is nothing to learn from, or the search didn't converge."""


class OutputFolderError(PatronageError, FileExistsError):
    """The output folder contains files that a previous run of the job could not have written."""
