"""Column expressions that run in the JVM and do not depend on tables or paths."""
