"""Column expressions. All run in the JVM and work regardless of ANSI mode or time zone."""
