"""Dashboard and kitchen reports built from order lines.

Strings are compared exactly, duplicate lines are counted, and ties are broken by ascending name.
"""
