"""Column expressions for text, time, geography and JSON. All of them run inside the JVM."""
