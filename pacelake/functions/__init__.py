"""Column expressions that run in the JVM, never raise on invalid input and are independent of the session time zone."""
