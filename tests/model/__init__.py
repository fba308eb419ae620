"""Brute-force reference implementation of the library that processes events sequentially in plain Python.

It shares no code with the library. Each query has a function of the same name here, which takes the
loaded `Tables` and returns the expected rows as tuples.
"""
