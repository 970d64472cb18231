"""Generic DataFrame transformations that work with any key and value columns."""
