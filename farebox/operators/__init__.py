"""DataFrame-to-DataFrame operators over trip messages and typed trips.

Each operator works on a batch DataFrame and on a streaming one alike.
"""
