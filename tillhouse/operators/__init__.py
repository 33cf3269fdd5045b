"""DataFrame transformations, independent of the data lake and the warehouse.

Most are lazy. Those that detect hot keys, rank, iterate or reuse a large result trigger Spark
jobs when called, and may write to the scratch directory.
"""
