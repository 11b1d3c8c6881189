"""Domain-agnostic DataFrame operators that take the columns they work on as arguments."""
