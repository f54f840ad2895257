"""Operators that take DataFrames and return a DataFrame or a small fitted model without writing any output."""
