"""Column expressions shared by the claim operators. All run inside the JVM."""
