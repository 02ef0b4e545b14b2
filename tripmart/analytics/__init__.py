"""Business metrics and dashboard tables.

Functions that take a mart accept either a stored mart or one built on the fly. In the latter case,
column pruning means Spark computes only the requested measures.
"""
