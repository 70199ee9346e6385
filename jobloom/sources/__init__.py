"""I/O layer: table readers, the store, lookup tables and model server clients."""
