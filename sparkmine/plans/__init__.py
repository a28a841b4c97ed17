"""Whole jobs and named queries.

Jobs take input and output paths and write their results; queries take a session and
a data folder holding the input tables and return a DataFrame.
"""
