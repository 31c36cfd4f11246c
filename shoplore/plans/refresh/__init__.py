"""Table refreshes, either as a full rebuild or incrementally from order updates."""
