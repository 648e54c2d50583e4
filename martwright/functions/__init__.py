"""Column expressions with project-specific semantics. All of them run natively in the JVM."""
