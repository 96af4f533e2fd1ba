"""Column expressions. Each takes column names or SQL text and stays inside the JVM."""
