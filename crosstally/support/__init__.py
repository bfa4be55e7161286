"""Generic DataFrame and file system utilities with no business logic."""
