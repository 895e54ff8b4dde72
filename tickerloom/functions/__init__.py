"""Column expressions that use only Spark built-in functions and are safe under ANSI mode."""
