"""Column expressions for dates, money, rates and CSV text. All of them run inside the JVM."""
