"""Domain-agnostic DataFrame operators. All avoid processing an entire table or a hot key in a single task."""
