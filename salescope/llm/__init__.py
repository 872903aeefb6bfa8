"""Operators and jobs that prepare text, vectors and conversations for model training.

Each module holds one operator with its own general interface; :mod:`salescope.llm.jobs` applies them
to whole tables.  Nothing else in the library imports this package.
"""
