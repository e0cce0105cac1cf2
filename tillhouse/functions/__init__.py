"""Column expressions for dates, the calendar and exact arithmetic. All run inside the JVM."""
