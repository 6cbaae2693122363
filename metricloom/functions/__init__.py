"""Column expression helpers, all evaluated in the JVM."""
