"""Column expressions. All of them are evaluated natively by Spark, without Python workers."""
