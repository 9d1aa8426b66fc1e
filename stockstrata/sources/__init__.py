"""I/O for input files, stored tables and the shared work folder."""
