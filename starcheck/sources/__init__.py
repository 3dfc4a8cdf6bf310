"""Reading raw extracts with declared schemas, and writing published tables."""
