"""Column expressions: dates, names and validation rules. All are built-in Spark functions,
so they stay inside whole-stage code generation; none is a Python UDF."""
