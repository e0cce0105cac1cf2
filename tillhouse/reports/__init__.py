"""Business reports over the star schema.

Every report takes a session and a `source`, which is a warehouse or its root folder, a folder of
`<table>.parquet` files, or a mapping from table names to DataFrames, and returns a DataFrame.

Reports by period leave out lines whose `date_key` is not a day of the calendar. Reports on
"current" members leave out lines that point at a superseded version; pass
`restatement.restated(star)` as the source to keep them.
"""
