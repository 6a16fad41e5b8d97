"""Generic DataFrame transformations and statistics. Column names are always passed as parameters."""
