-- Each request in the 30 five-minute windows that hold it.
SELECT *, to_timestamp((epoch_us(ts) // 10000000 - ticks_earlier) * 10) AS window_start
FROM distinct_requests, range(30) AS earlier(ticks_earlier)
