"""Column expressions. All of them are built from native Spark functions and run in the JVM."""
