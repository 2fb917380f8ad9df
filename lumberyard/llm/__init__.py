"""Operators that prepare a text corpus for language-model training.

Each module holds one operator, general in its inputs, and the job that runs it over
a warehouse folder.  Nothing else in the library imports this subpackage.
"""
