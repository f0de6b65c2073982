"""Column expressions for phones, times, call legs and bearer events. All run inside the JVM."""
