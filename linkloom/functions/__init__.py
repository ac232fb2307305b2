"""Column expressions. All use Spark built-ins, so no rows are serialized to Python."""
