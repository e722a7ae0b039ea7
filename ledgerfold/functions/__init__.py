"""Column expressions for text, tax IDs, money and months. All of them run in the JVM."""
