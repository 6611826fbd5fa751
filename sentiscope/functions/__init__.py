"""Column expressions shared by the operators.

Everything here except ``html`` is a built-in Spark expression (JVM side, inside
whole-stage code generation). ``html`` holds the Python UDFs, the HTML
parser, which Spark has no built-in for.
"""
