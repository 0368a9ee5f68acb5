"""Custom exceptions that let a scheduler distinguish data errors from transient failures."""


class CitegraphError(Exception):
    """Base class for all citegraph errors."""


class CyclicGraphError(CitegraphError):
    """The citation graph contains a directed cycle, which indicates conflicting records."""


class MissingColumnError(CitegraphError, ValueError):
    """An input table is missing a required column."""


class MissingTableError(CitegraphError, FileNotFoundError):
    """No table or file exists at the expected path."""


class ShardSchemaMismatchError(CitegraphError):
    """Shards of the same table have mismatched schemas."""


class UnsafeOverwriteError(CitegraphError):
    """The directory to overwrite contains something other than the expected table."""


class InvalidTeleportError(CitegraphError, ValueError):
    """The personalised PageRank weights do not form a probability distribution."""


class CheckpointMismatchError(CitegraphError):
    """The ranking checkpoint was written with different settings or for a different graph."""


class IdCollisionError(CitegraphError):
    """Two distinct raw ids map to the same numeric id."""
