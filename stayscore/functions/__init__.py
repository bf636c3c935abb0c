"""Column expressions for numbers, timestamps and the text formats the jobs parse."""
