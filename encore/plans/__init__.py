"""Table jobs and reports composed from the operators, one module per subject."""
