"""Reports and load jobs composed from the operators."""
