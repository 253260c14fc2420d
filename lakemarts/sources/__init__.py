"""Lake I/O, catalog publication and input checks."""
