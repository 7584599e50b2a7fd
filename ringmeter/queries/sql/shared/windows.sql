unnest(['2m', '10m']) AS time_window, unnest([INTERVAL 2 MINUTES, INTERVAL 10 MINUTES]) AS span
