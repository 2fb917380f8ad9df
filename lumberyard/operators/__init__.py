"""DataFrame-to-DataFrame operators, independent of where their input comes from.

Batch jobs and streaming queries share them: none of them aggregates across rows
unless its name says so.
"""
