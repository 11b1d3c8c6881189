"""I/O for input tables, workbooks, CSV text and published job output."""
