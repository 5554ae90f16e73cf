"""Column expressions: row-level rules and aggregate metrics that run inside the JVM."""
