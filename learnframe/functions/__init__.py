"""Row-level expressions, built as Spark SQL strings.

A model expands into hundreds of terms. Spark parses such an expression in one call, whereas
composing it from ``Column`` objects costs several JVM calls per operator.
"""
