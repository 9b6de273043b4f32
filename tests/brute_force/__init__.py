"""Row-by-row Python reference implementations of jobs that cannot be expressed in SQL.

Nothing here imports the library. Each implementation is named after its job, takes the input
tables as lists of rows, and yields the expected output rows in the job's column order.
"""
