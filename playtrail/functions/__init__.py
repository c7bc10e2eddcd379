"""Column expressions: dates and times, arrays, and counting."""
