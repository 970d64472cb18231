"""Storage layer: catalog tables, restartable publishing, delimited exports and temporary storage."""
