"""Operators that prepare training data for language models.

The rest of the library does not depend on this subpackage. See ``README.md`` in this directory
for the operators, and ``jobs`` for the jobs that apply them to their input tables.
"""
