"""What the corpus operators run inside a task, on a bounded share of the data."""
