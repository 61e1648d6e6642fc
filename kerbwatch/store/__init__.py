"""Storage layer: the tables maintained by the audit's jobs and safe write operations on them."""
