"""Column expressions. All of them run in the JVM and are safe under ANSI mode."""
