"""Query plan patterns shared by the operators. None processes an entire group in a single task."""
