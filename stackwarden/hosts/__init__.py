"""Alert rules and trend analysis for the output of scheduled host checks."""
