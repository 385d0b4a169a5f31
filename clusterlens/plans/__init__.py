"""Jobs that read the data folder and compose the operators into results."""
