"""Column expressions shared by the billing operators (JVM-side, no UDFs)."""
