"""Column expressions shared by every layer; all JVM-side, no Python UDFs."""
