"""Jobs that read from the warehouse, apply operators, write the results and update the run log."""
