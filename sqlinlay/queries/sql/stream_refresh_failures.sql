-- Runs, failures and late arrivals per environment and hour.
SELECT env, date_trunc('hour', started_at) AS hour_start,
       count(*) AS n_runs,
       count(*) FILTER (outcome = 'failed') AS n_failed,
       count(*) FILTER (received_at > started_at + INTERVAL 1 HOUR) AS n_late,
       max(duration_ms) FILTER (outcome = 'ok' AND duration_ms >= 0) AS max_ok_ms
FROM (SELECT DISTINCT * FROM refresh_runs)
GROUP BY env, hour_start
