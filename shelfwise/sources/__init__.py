"""I/O for reading inputs and writing tables, models and reports."""
