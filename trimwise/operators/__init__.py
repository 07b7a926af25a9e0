"""DataFrame -> DataFrame operators of the program, one module per subject."""
