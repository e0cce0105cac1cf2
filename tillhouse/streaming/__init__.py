"""Structured Streaming jobs that ingest Parquet files from landing directories.

Point-of-sale records can arrive days or years late, or be future-dated by an incorrect clock, so
these jobs use no watermarks. No late data is dropped, and results are independent of arrival
order, micro-batch boundaries and restarts. Each job returns its active `StreamingQuery`. By
default the query processes all available data and stops; on restart it resumes from its checkpoint.
"""
