"""Column expressions for labels, typed values, periods and JSON bodies. All of them run in the JVM."""
