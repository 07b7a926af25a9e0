"""Jobs that read the raw inputs and compose the operators."""
