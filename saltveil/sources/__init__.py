"""Declared schemas, table readers, database slices and stored-table sinks."""
