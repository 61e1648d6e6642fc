"""Array routines that the operators run inside tasks, on one bounded chunk of rows at a time."""
