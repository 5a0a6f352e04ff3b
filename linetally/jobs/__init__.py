"""Stand-alone jobs, each runnable with ``python -m linetally.jobs.<name>``."""
