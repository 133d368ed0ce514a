"""Column expressions: cleaning, parsing, classification and rates, all JVM-side."""
