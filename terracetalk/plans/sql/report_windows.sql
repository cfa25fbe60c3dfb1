SELECT request_id, timezone('UTC', window_start) AS window_start_utc,
    timezone('UTC', make_timestamp((epoch_us(window_start) + epoch_us(window_end)) // 2))
        AS midpoint_utc,
    timezone('UTC', window_end) AS window_end_utc
FROM {{request_windows}}
