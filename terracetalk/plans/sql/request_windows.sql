-- Requests with their windows in UTC wall clock time.
SELECT *, coalesce(cutoff_hour, 9) AS end_hour,
    CASE WHEN end_hour BETWEEN 0 AND 23
        THEN date_trunc('day', timezone('UTC', as_of) - to_hours(end_hour)) + to_hours(end_hour)
    END AS window_end,
    CASE WHEN window_kind = 'trailing_24h' THEN window_end - INTERVAL 24 HOUR
        ELSE window_end::DATE - ((isodow(window_end) + 2) % 7 + 7)::INT + TIME '19:30'
    END AS window_start
FROM report_requests
