"""Column expressions shared by all operators. All run in the JVM, without Python UDFs."""
