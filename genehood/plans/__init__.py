"""End-to-end plans: the neighbourhood analysis, whole runs, restarts and table upkeep."""
