"""Structured Streaming jobs that process the data landed since their last run, then stop.

Each job reads `<landing>/<table>` and stores its checkpoint in the warehouse. Rows may arrive in any order.
No watermark is set, since it would drop late rows, so results are independent of batch boundaries and restarts.

As a result, state can never be evicted. Jobs that only need key lookups use Spark's state store. Jobs that
would have to keep every event in state read from a Parquet table instead, limited to events near the
micro-batch's time range.
"""
