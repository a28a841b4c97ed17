"""Column expressions shared by the operators. All are built-in Spark expressions,
so they stay inside the JVM and whole-stage code generation."""
