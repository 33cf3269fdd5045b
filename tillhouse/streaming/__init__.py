"""Structured Streaming jobs that process files as they arrive in the lake.

Late data is never dropped, so no job uses a watermark. State that scales with the input is kept
in Parquet tables rather than in Spark's state store. A job restarted on the same warehouse
resumes from its checkpoint.
"""
