"""Exception types raised by rosterlake."""


class RosterlakeError(Exception):
    """Base class for all rosterlake errors."""


class MissingTableError(RosterlakeError, FileNotFoundError):
    """An input file or table does not exist."""


class MissingColumnsError(RosterlakeError, ValueError):
    """An input is missing columns declared in its schema."""


class IncompleteTableError(RosterlakeError):
    """A table's last write did not finish, so its files must not be read."""


class MalformedExportError(RosterlakeError, ValueError):
    """An export cannot be read without data loss. ``faults`` maps each bad file to its error."""

    def __init__(self, faults: dict[str, str]) -> None:
        super().__init__(
            "; ".join(f"{file}: {error}" for file, error in sorted(faults.items()))
        )
        self.faults = faults
