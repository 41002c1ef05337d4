"""Sources: table loaders and decoders for the landed inputs."""

from tessera.sources.tables import read_table

__all__ = ["read_table"]
