"""Column expressions shared by the operators: text folding, keyword tests,
exact rounding, sentiment labels and field checks.  All are built-in Spark
expressions, so they run inside whole-stage code generation."""
