"""Column expressions used by the tag models; all run inside the JVM."""
