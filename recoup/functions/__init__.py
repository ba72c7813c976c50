"""Column expressions for cells, dates, money and handles. All of them run inside the JVM."""
