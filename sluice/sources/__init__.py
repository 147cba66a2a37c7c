"""Reading sources: any Spark file format, reader options, declared schemas,
corrupt-record checks, and landed JSON-lines files."""

from sluice.sources.read import CorruptSourceError, LoadedSource, read_source

__all__ = ["CorruptSourceError", "LoadedSource", "read_source"]
