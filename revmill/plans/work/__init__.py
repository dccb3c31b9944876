"""Project and task reporting: assignments, workload and progress."""
