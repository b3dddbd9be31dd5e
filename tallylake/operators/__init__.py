"""Generic, skew-tolerant DataFrame operators that take keys and columns as arguments."""
