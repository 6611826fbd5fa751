"""Operators for preparing language-model training data, on Spark DataFrames.

Each operator module takes DataFrames and returns DataFrames; ``queries`` holds one function
``(spark, tables_folder) -> DataFrame`` per operator that applies it to a whole table.
"""
