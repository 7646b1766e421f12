"""Data operators: pure DataFrame -> DataFrame functions, usable on batch and streams."""
